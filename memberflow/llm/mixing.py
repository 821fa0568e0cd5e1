"""Mix sources to target weights with a low-discrepancy schedule.

The words of each source, its documents in shuffled order, are laid end to end and cut into
blocks of equal size.  Slot i of the schedule takes the golden-ratio point frac(i * phi), and
the source whose share of the cumulative weights holds that point; any stretch of the schedule
so has each source close to its share.  The r-th slot of a source takes its r-th block, and
starts again from the first when all blocks are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberflow.llm.storage import stored
from memberflow.llm.words import words

#: The schedule has about this many slots whatever the corpus size, so blocks grow with the corpus.
SLOTS = 1 << 16
#: Weights given to the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words to take, as a multiple of all words, and the most that a source may give, as a multiple of its words.
TOTAL, MOST = 1.5, 2.0
#: Points are multiples of 1 / MODULUS; MULTIPLIER / MODULUS is the golden ratio's fraction.
MODULUS, MULTIPLIER = 1 << 31, 1327217885


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """source, source_size, target: words to take from each source.

    Sources share ``total`` times all words by weight.  One whose share exceeds ``most`` times its
    own words stops there, and the others share the excess by weight.  With the sources ordered
    by room per weight, those that stop come first, so running sums give the level at which the
    rest meet the total.  One row per source is handled here, however many documents there are.
    """
    every = Window.partitionBy()
    filling = Window.orderBy("room", "at").rowsBetween(Window.unboundedPreceding, -1)
    by_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                 .withColumn("at", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                 .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("at") % len(weights) + 1).cast("int")))
                 .withColumn("cap", F.col("source_size") * most)
                 .withColumn("room", F.col("cap") / F.col("weight"))
                 .withColumn("level", (F.sum("source_size").over(every) * total - F.coalesce(F.sum("cap").over(filling), F.lit(0.0)))
                             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0)))))
    # the first level that lies below its own source's room holds for all later sources
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "at", "level"))).over(every)["level"]
    return by_source.select("source", "source_size", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


def schedule(targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """One row per slot: slot, source, turn, block, words (how many of the block's words it takes).

    ``targets`` needs ``blocks``, the number of blocks of each source.  The last turn of a source
    takes only the words still missing from its target.  Turns that the points leave over, at most
    a few per source, close the schedule.
    """
    # words of a source before its turn-th block, all earlier passes included
    before = "(turn div blocks) * source_size + ((turn % blocks) * source_size) div blocks"
    turns = (targets.where("target > 0").withColumn("wanted", F.round("target").cast("long"))
             .withColumn("turn", F.explode(F.expr("sequence(0L, (wanted * blocks) div source_size + 1)")))
             .withColumn("before", F.expr(before))
             .withColumn("turn", F.col("turn") + 1).withColumn("after", F.expr(before)).withColumn("turn", F.col("turn") - 1)
             .where("before < wanted")
             .select("source", "turn", F.expr("turn % blocks").alias("block"), F.expr("least(after, wanted) - before").alias("words")))
    order = Window.orderBy("point", "slot")
    edges = (targets.withColumn("point", F.coalesce(F.sum("target").over(
        Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        / F.sum("target").over(Window.partitionBy())).where("target > 0")
        .select("point", F.lit(-1).cast("long").alias("slot"), F.struct("source").alias("of")))
    points = (targets.sparkSession.range(2 * slots, numPartitions=1)
              .select(((F.col("id") * MULTIPLIER) % MODULUS / float(MODULUS)).alias("point"), F.col("id").alias("slot"),
                      F.lit(None).cast("struct<source:string>").alias("of")))
    ranked = (edges.union(points).withColumn("of", F.last("of", ignorenulls=True).over(order)).where("slot >= 0")
              .withColumn("nth", (F.row_number().over(Window.partitionBy("of").orderBy("slot")) - 1).cast("long"))
              .select(F.col("of.source").alias("of"), "nth", "slot"))
    return (turns.join(ranked, F.col("source").eqNullSafe(F.col("of")) & (F.col("turn") == F.col("nth")), "left")
            .select(F.coalesce("slot", F.lit(2 * slots)).alias("slot"), "source", "turn", "block", "words"))


def _laid_out(sizes: DataFrame) -> DataFrame:
    """``sizes`` with each document's place in the shuffled words of its source.

    Documents are dealt to buckets by hash; a bucket's place is the sum of the earlier ones.
    So a source that holds most documents is still spread over many tasks.
    """
    buckets = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(4096))
    dealt = sizes.withColumn("bucket", buckets)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = (dealt.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("of"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")))
    inside = (Window.partitionBy("source", "bucket").orderBy(F.xxhash64(F.lit(13), "doc_id"), "doc_id", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(places, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("b")))
            .select("doc_id", "row", "source", "size", (F.col("before") + F.col("inside")).alias("place")))


def _row_number() -> Column:
    """A number that follows from the row alone, so that reruns agree; only repeated rows share one."""
    return F.xxhash64("doc_id", "source", "text")


def document_sizes(docs: DataFrame) -> DataFrame:
    """row (a stable number of the row), doc_id, source and size (words)."""
    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                              F.size(words(F.col("text"))).cast("long").alias("size"),
                              _row_number().alias("row")), "sizes")


def mix_pieces(sizes: DataFrame, targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The mix: slot, turn, doc_id, row, first_word, n_words.  One row per piece of a document that a slot takes.

    A document may lie in several blocks.  A block holds a fixed share of the words, so no source,
    however large, gathers in one task.
    """
    whole = F.sum("source_size").over(Window.partitionBy())
    targets = targets.where("source_size > 0").withColumn(
        "blocks", F.ceil(F.col("source_size") * slots / whole).cast("long"))
    takes = schedule(targets, slots).select(F.col("source").alias("gives"), "slot", "turn", F.col("block").alias("given"), "words")
    pieces = (_laid_out(sizes.where("size > 0"))
              .join(targets.select(F.col("source").alias("of"), "source_size", "blocks"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("block", F.explode(F.expr("sequence(((place + 1) * blocks - 1) div source_size, "
                                                    "((place + size) * blocks - 1) div source_size)")))
              .withColumn("opens", F.expr("(block * source_size) div blocks")))
    start, stop = F.greatest("place", "opens"), F.least(F.col("place") + F.col("size"), F.col("opens") + F.col("words"))
    return (pieces.join(takes, F.col("source").eqNullSafe(F.col("gives")) & (F.col("block") == F.col("given")))
            .select("slot", "turn", "doc_id", "row", (start - F.col("place")).alias("first_word"), (stop - start).alias("n_words"))
            .where("n_words > 0"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: a row stands once for each pass that takes its first word.

    Sources over their target lose documents; those under it have some twice.  Documents without
    words take no room in the mix and stay as they are.
    """
    sizes = document_sizes(docs)
    times = mix_pieces(sizes, source_targets(sizes)).where("first_word = 0").groupBy("row").agg(F.count("*").alias("times"))
    copies = sizes.groupBy("row").agg(F.count("*").alias("same"))  # repeated rows share what they are taken
    numbered = docs.withColumn("_row", _row_number())
    kept = (copies.join(times, "row", "left").join(sizes.where("size = 0").select("row").distinct().withColumn("blank", F.lit(True)), "row", "left")
            .select(F.col("row").alias("_of"), "same", F.coalesce("times", F.when(F.col("blank"), F.col("same")), F.lit(0)).alias("times"))
            .where("times > 0"))
    return (numbered.join(kept, F.col("_row") == F.col("_of"))
            .withColumn("_n", F.explode(F.expr("sequence(1, cast(ceil(times / same) as int))").cast("array<int>")))
            .select(*[docs[c] for c in docs.columns]))
