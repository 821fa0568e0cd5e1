"""Remove lines that repeat an earlier line of the corpus, exactly or with one character changed.

Two lines are within one edit if deleting one character makes them equal: the same position of
both (a change), or a position of the longer (an insertion).  So lines emit their deletion
variants as hashed keys, and equal keys meet.

A line has as many variants as characters, yet an edit leaves all but one segment of the line
untouched.  So lines first meet by the hashes of everything but one half.  Few lines share such a
hash; only their texts are fetched.  They then meet by everything but a small segment of the other
half, and only that segment's variants are built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberflow.llm.storage import stored
from memberflow.operators.prefilter import possible_partners

#: Lines of fewer characters must be equal: one character may be all that tells them apart ("Step 1", "Step 2").
LEAST_CHARS = 20
COARSE, FINE = 2, 32


def _outside(line: Column, n: Column, segments: int, x: Column) -> Column:
    """(x, key, start, length of the inside) of a line of ``n`` characters without one segment; the key stands for all the rest.

    Lines one edit apart share the longer one's length class, so each line is keyed in its own
    class (x below ``segments``) and the next (x from ``segments``).  Everything before the segment
    is counted from the left, the rest from the right.
    """
    j, size = x % segments, n + F.floor(x / segments).cast("int")
    left = F.floor(size * j / segments).cast("int")
    right = (size - F.floor(size * (j + 1) / segments)).cast("int")
    key = F.xxhash64(size, j, F.substring(line, F.lit(1), left), F.right(line, right))
    return F.struct(x.alias("x"), key.alias("key"), (left + 1).alias("start"), (n - left - right).alias("inside"))


def _halves(line: Column) -> Column:
    """The keys of a line without either half, in both length classes, by x; none for a short line.

    Written out for each x, since Spark compiles that, and counts the characters once; a lambda it would interpret.
    """
    n = F.length(line)
    return F.when(n >= LEAST_CHARS, F.array(*[_outside(line, n, COARSE, F.lit(x))["key"] for x in range(2 * COARSE)])).otherwise(
        F.array().cast("array<bigint>"))


def _segments(line: Column, n: Column, half: Column) -> Column:
    """The keys of a line without each small segment of the half that ``half`` leaves out."""
    per_half = FINE // COARSE
    first = (F.floor(half / COARSE) * FINE + half % COARSE * per_half).cast("int")
    return F.transform(F.sequence(first, first + per_half - 1), lambda x: _outside(line, n, FINE, x))


def _shared(rows: DataFrame) -> DataFrame:
    """``rows`` (line hash, key ...) whose key belongs to several distinct lines."""
    keys = stored(rows.groupBy("key").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a < b").select("key"), "shared-keys")
    return possible_partners(rows, F.col("key"), keys, F.col("key")).join(keys, "key")


def near_lines(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """The hashes of distinct lines that have an earlier neighbour.

    ``heads`` holds each distinct line's hash, first place (doc_id, line_no) and ``halves``;
    ``lines`` the texts of all places.
    """
    place = ["doc_id", "line_no", "hash"]
    half_equal = stored(_shared(heads.select(*place, F.posexplode("halves").alias("half", "key"))).drop("key"), "half-equal-lines")
    wanted = possible_partners(lines.select(*place, "line"), F.col("hash"), half_equal, F.col("hash"))
    texts = stored(wanted.join(half_equal.select(*place).distinct(), place).distinct().withColumn("n", F.length("line")), "half-equal-texts")
    fine = stored(_shared(half_equal.join(texts, place).select(*place, F.explode(_segments(F.col("line"), F.col("n"), F.col("half"))).alias("s"))
                          .select(*place, "s.*")), "equal-but-a-segment")
    fine = fine.join(texts, place).withColumn("inside_text", F.substring("line", F.col("start"), F.col("inside"))).drop("line", "n")
    deleted = F.transform(F.expr("sequence(1, greatest(inside, 1))"), lambda i: F.struct(i.alias("at"), F.concat(
        F.substring(F.col("inside_text"), F.lit(1), i - 1), F.substring(F.col("inside_text"), i + 1, F.col("inside"))).alias("rest")))
    variants = fine.where("inside > 0").withColumn("v", F.explode(deleted)).select(*place, "key", "inside", "v.*")
    # a change: both lines lack the same position
    changed = variants.select(*place, F.xxhash64("key", "inside", "at", "rest").alias("variant"))
    # an insertion: the longer line lacks a position, the shorter none
    longer = variants.select(*place, F.xxhash64("key", "rest").alias("variant"))
    shorter = fine.select(*place, F.xxhash64("key", "inside_text").alias("variant"))

    def earliest(of: DataFrame, among: DataFrame) -> DataFrame:
        first = among.groupBy("variant").agg(F.min(F.struct(*place)).alias("first"))
        return of.join(first, "variant").where(F.struct("doc_id", "line_no") > F.struct("first.doc_id", "first.line_no"))
    pairs = earliest(changed, changed).union(earliest(longer, shorter)).union(earliest(shorter, longer)).drop("variant").distinct()
    earlier = texts.select(F.struct(*place).alias("first"), F.col("line").alias("first_line"))
    return (pairs.join(texts, place).join(earlier, "first")
            .where(F.levenshtein("line", "first_line", 1).between(0, 1)).select("hash").distinct())


def removed_lines(docs: DataFrame) -> DataFrame:
    """doc_id, removed: the numbers (from 0) of the lines to drop from each document that has any."""
    blank = F.btrim(F.col("line"), F.lit(" \t\x0b\x0c\r")) == ""  # stops at the first other character
    lines = (docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .where(~blank).withColumn("hash", F.xxhash64("line")))
    places = stored(lines.select("doc_id", "line_no", "hash", F.xxhash64(F.lit(5), "line").alias("check"),
                                 _halves(F.col("line")).alias("halves")), "line-places")
    heads = stored(places.groupBy("hash", "check").agg(F.min(F.struct("doc_id", "line_no", "halves")).alias("head"), F.count("*").alias("n"))
                   .select("hash", "check", "head.*", "n"), "distinct-lines")
    near = near_lines(heads, lines).withColumn("near", F.lit(True))
    # lines that stand once and have no neighbour stay, so only the others meet their places again
    gone = stored(heads.join(near, "hash", "left").where("near or n > 1")
                  .select("hash", "check", F.col("doc_id").alias("head_doc"), F.col("line_no").alias("head_line"), "near"), "lines-to-drop")
    again = (possible_partners(places.select("doc_id", "line_no", "hash", "check"), F.col("hash"), gone, F.col("hash")).join(gone, ["hash", "check"])
             .where("near or doc_id > head_doc or line_no > head_line"))
    return again.groupBy("doc_id").agg(F.collect_set("line_no").alias("removed"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, removed (line numbers from 0) and kept (the text without them).

    A line goes if an equal line, or for lines of LEAST_CHARS characters or more one within a single
    edit, stands earlier: in a smaller doc_id, or further up in the same document.  Lines are judged
    on the input.  Blank lines stay; a null text has no lines and stays null.  Rows that share a
    doc_id share their cuts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = F.split("text", "\n")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return (docs.join(removed_lines(docs), "doc_id", "left")
            .select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
                    F.array_sort(removed).alias("removed"),
                    F.when(F.size(removed) == 0, F.col("text")).otherwise(F.array_join(
                        F.filter(lines, lambda _, i: ~F.array_contains(removed, i)), "\n")).alias("kept")))
