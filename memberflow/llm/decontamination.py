"""Find benchmark items inside documents, word for word or lightly edited.

1. Probes: the shingle at every few words of each document is looked up among the items'
   shingles.  A passage close enough to an item keeps unedited runs longer than the step
   (``probe_step``), so no such passage is missed, and few words are ever looked at twice.
2. Each hit places an item-sized window in the document.  Windows and items get 64-bit
   SimHash fingerprints, cut into RADIUS + 1 blocks: fingerprints within RADIUS bits agree on
   at least one block, so an equality join on (item, block, value) finds them all.
3. The pairs left are compared exactly, by the weighted Jaccard similarity of their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.llm.storage import stored
from memberflow.llm.words import shingle_hashes, words

#: Words per shingle, and the least similarity of a match.
SHINGLE, SIMILARITY = 5, 0.8
#: Differing bits between fingerprints that are still compared.  Passages of similarity 0.8 differ in
#: about 10 of 64 bits, with a standard deviation of 3.
RADIUS = 20


def simhash(shingles: Column) -> Column:
    """64 bits: bit i is set if most shingle hashes have it set."""
    def votes(i: int) -> Column:
        return F.aggregate(shingles, F.lit(0), lambda sum_, h: sum_ + F.getbit(h, F.lit(i)).cast("int") * 2 - 1)
    value = F.lit(0).cast("long")
    for i in range(64):
        bit = 1 << i if i < 63 else -(1 << 63)
        value = value.bitwiseOR(F.when(votes(i) > 0, F.lit(bit)).otherwise(F.lit(0)).cast("long"))
    return value


def fingerprint_blocks(fingerprint: Column, radius: int = RADIUS) -> Column:
    """radius + 1 (number, value) blocks that together hold all 64 bits."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*[F.struct(F.lit(k).alias("k"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("v"))
                     for k, (a, b) in enumerate(zip(edges, edges[1:]))])


def weighted_jaccard(a: Column, b: Column) -> Column:
    """Similarity of two bags of hashes: shared copies by copies in either."""
    def copies(bag: Column, h: Column) -> Column:
        return F.size(F.filter(bag, lambda x: x == h))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda acc, h: acc + F.least(copies(a, h), copies(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def _tokens(text: Column) -> Column:
    return words(F.lower(text))


def find_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document and item it holds: doc_id, item_id, first_word, n_words, similarity (of the best window).

    ``docs``: doc_id, text; ``items``: item_id, text.  Case is ignored.  Null and empty texts match
    nothing; an item of fewer than SHINGLE words is one shingle and matches only whole documents.
    Repeated rows count once.
    """
    items = stored(items.select(F.col("item_id").cast("long").alias("item_id"), _tokens(F.col("text")).alias("item_words"))
                   .where(F.size("item_words") > 0).distinct()
                   .withColumn("item_shingles", shingle_hashes(F.col("item_words"), SHINGLE))
                   .withColumn("item_print", simhash(F.col("item_shingles"))), "items")
    # At similarity s a passage lacks at most (1 - s) of an item's n shingles, and an edit inside it costs
    # SHINGLE - 1 at least: for s >= 0.8 an unedited run of min(n, SHINGLE - 1) shingles is left.
    step = F.least(F.lit(SHINGLE - 1), F.size("item_shingles")) if similarity >= 0.8 else F.lit(1)
    step = items.agg(F.min(step)).first()[0] or 1

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    probes = (docs.select("doc_id", _tokens(F.col("text")).alias("w")).where(F.size("w") > 0)
              .select("doc_id", F.posexplode(shingle_hashes(F.col("w"), SHINGLE, step=step)).alias("nth", "shingle")))
    known = items.select("item_id", F.size("item_words").alias("n_words"), F.posexplode("item_shingles").alias("at", "shingle"))
    starts = (probes.join(known, "shingle")
              .select("doc_id", "item_id", "n_words", F.greatest(F.col("nth") * step - F.col("at"), F.lit(0)).alias("first_word")))
    windows = starts.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "n_words", "first_word")).alias("windows"))
    cut = (docs.join(windows, "doc_id").select("doc_id", _tokens(F.col("text")).alias("w"), F.explode("windows").alias("x"))
           .select("doc_id", "x.item_id", "x.first_word", "x.n_words", shingle_hashes(
               F.slice("w", F.col("x.first_word") + 1, F.col("x.n_words")), SHINGLE).alias("shingles")))
    cut = stored(cut.where(F.size("shingles") > 0), "windows").withColumn("print", simhash(F.col("shingles")))

    near = (cut.withColumn("block", F.explode(fingerprint_blocks(F.col("print"))))
            .join(items.withColumn("block", F.explode(fingerprint_blocks(F.col("item_print")))), ["item_id", "block"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .dropDuplicates(["doc_id", "item_id", "first_word"])
            .withColumn("similarity", weighted_jaccard(F.col("shingles"), F.col("item_shingles")))
            .where(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), "n_words")).alias("best")
    return near.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.n_words", "best.similarity")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold none of the items; rows with a null doc_id are judged together."""
    found = find_items(docs, items).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"].cast("long").eqNullSafe(F.col("_found")), "left_anti")
