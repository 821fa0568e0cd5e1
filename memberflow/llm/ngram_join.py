"""Exact Jaccard similarity join of documents on word n-grams, and the groups that the links form.

Only distinct shingle sets are compared; documents with equal sets share one.

If two sets are similar enough, the parts of them that come first in a common order of all
shingles must overlap (the prefix principle).  Frequent shingles come last in that order.

- Small sets enumerate the pairs of shingles in their prefix.  A pair is shared by few sets.
- Large sets, with too many pairs, look up single shingles in inverted lists.

``choose_boundary`` sets the size between the two by weighing the pairs a set would emit against
the entries its lists hold.  Sets just below it enter the lists as well, to meet larger partners.

Sets with a key in common are compared in two steps.  First each set meets one partner, the least
edited set under a key, which ties large groups of near copies together.  Then only sets that are still in different groups
meet, so that a group of n sets does not give n * n pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.llm.components import connected
from memberflow.llm.hashing import Rolling, combine, mix, signed, text_blocks, word_spans, word_symbols
from memberflow.llm.storage import stored

#: Shingles in one of so many texts count as frequent.  That bounds their number by this times the mean
#: number of shingles of a text, whatever the corpus size.  They are counted where two texts of a block share them.
FREQUENT = 8192
#: A row sent to another task costs about as much as comparing this many list entries.
ROW_COST = 8
#: Each set keeps, for so many classes of shingles, whether it has an odd number of them.
PARITY_BITS = 4096
#: The same for fewer classes: most unlike sets differ in these already.
FOLDED_BITS = 256
#: Texts compared with one other in the same task, on average.
HUB_ROWS = 1000
#: One in so many shingles is sampled to measure how long inverted lists are.
SAMPLED = 1024


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle) of the distinct shingles, ordered by text and shingle.  Shingles are 48-bit hashes."""
    starts, ends, before = word_spans(data, offsets)
    words = Rolling(word_symbols(data, starts, ends, lower=True))
    count = np.diff(before)
    shingles = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), shingles)
    first = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + before[text]
    value = words.spans(first, np.minimum(first + size, before[text + 1])) >> np.uint64(16)
    parts = []
    for low in range(0, len(count), 1 << 16):  # the text's number takes the 16 bits above
        a, b = np.searchsorted(text, (low, low + (1 << 16)))
        both = np.sort(((text[a:b] - low).astype(np.uint64) << np.uint64(48)) | value[a:b])
        new = np.ones(len(both), dtype=bool)
        new[1:] = both[1:] != both[:-1]
        both = both[new]
        parts.append(((both >> np.uint64(48)).astype(np.int64) + low, both & np.uint64((1 << 48) - 1)))
    return np.concatenate([t for t, _ in parts]), np.concatenate([v for _, v in parts])


def _prefix(sizes: np.ndarray, percent: int, shared: int) -> np.ndarray:
    """How many of its first shingles a set must show to have ``shared`` in common with each similar set."""
    return np.minimum(sizes, sizes - (percent * sizes + 99) // 100 + shared)


def _parities(value: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The parity bits of each text, 64 to a number; text i has the shingles from ends[i] to ends[i + 1]."""
    out = []
    for low in range(0, len(ends) - 1, 128):  # counting takes eight bytes for each bit
        high = min(low + 128, len(ends) - 1)
        text = np.repeat(np.arange(high - low), np.diff(ends[low:high + 1]))
        classes = (value[ends[low]:ends[high]] % np.uint64(PARITY_BITS)).astype(np.int64)
        odd = (np.bincount(text * PARITY_BITS + classes, minlength=PARITY_BITS * (high - low)) & 1).astype(np.uint8)
        out.append(np.packbits(odd.reshape(-1, 64), axis=1, bitorder="little").view("<i8").ravel())
    return np.concatenate(out)


def _lists(values: np.ndarray, size: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, size), pa.int32()), pa.array(values.view(np.int64)))


def _describe(size: int, percent: int):
    """Per text its set (hash, size, parity bits); besides, frequent shingles with their counts and sampled prefix shingles."""
    names = ["doc_id", "set", "n", "bits", "folded", "shingle", "texts"]

    def rows(count, /, **columns):
        types = dict.fromkeys(["bits", "folded"], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(count, types.get(c, pa.int64()))) for c in names], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in text_blocks(batch.column("text")):
                text, value = _sets(data, offsets, size)
                n = np.bincount(text, minlength=stop - start)
                ends = np.concatenate([[0], np.cumsum(n)])
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(value + np.uint64(77)), dtype=np.uint64)])
                whole = combine(sums[ends[1:]] - sums[ends[:-1]], n)
                bits = _parities(value, ends)
                yield rows(stop - start, doc_id=batch.column("doc_id").slice(start, stop - start), set=pa.array(signed(whole)),
                           n=pa.array(n), bits=_lists(bits, PARITY_BITS // 64), folded=_lists(
                               np.bitwise_xor.reduce(bits.reshape(stop - start, -1, FOLDED_BITS // 64), axis=1).ravel(), FOLDED_BITS // 64))
                shingle, texts = np.unique(value, return_counts=True)
                often = texts > 1
                yield rows(often.sum(), shingle=pa.array(signed(shingle[often])), texts=pa.array(texts[often]))
                place = np.arange(len(text)) - ends[text]
                some = (place < _prefix(n, percent, 1)[text]) & (value % np.uint64(SAMPLED) == 0)
                yield rows(some.sum(), shingle=pa.array(signed(value[some])), set=pa.array(signed(whole[text[some]])))
    return run


def _keys(size: int, percent: int, boundary: int, frequent: np.ndarray):
    """(key, set) of every set that can have a similar partner besides its equals."""
    least = next(n for n in range(1, 102) if 100 * n >= percent * (n + 1))  # smaller sets are similar to equal ones only

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in text_blocks(batch.column("text")):
                text, value = _sets(data, offsets, size)
                n = np.bincount(text, minlength=stop - start)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(value + np.uint64(77)), dtype=np.uint64)])
                ends = np.concatenate([[0], np.cumsum(n)])
                whole = combine(sums[ends[1:]] - sums[ends[:-1]], n)
                at = np.searchsorted(frequent["shingle"], value)
                often = np.where((at < len(frequent)) & (frequent["shingle"][np.minimum(at, len(frequent) - 1)] == value),
                                 frequent["texts"][np.minimum(at, len(frequent) - 1)], 0) if len(frequent) else np.zeros(len(value), np.int64)
                order = np.argsort((text << 32) + np.minimum(often, (1 << 32) - 1), kind="stable")  # within a text by shingle already
                value, place = value[order], np.arange(len(text)) - ends[text]
                listed = (place < _prefix(n, percent, 1)[text]) & (n[text] >= least) & (100 * n[text] > percent * boundary)
                keys, sets = [value[listed]], [whole[text[listed]]]
                small = (place < _prefix(n, percent, 2)[text]) & (n[text] >= least) & (n[text] <= boundary)
                text_s, value_s = text[small], value[small]
                for gap in range(1, int(_prefix(np.array([boundary]), percent, 2)[0])):
                    if len(text_s) <= gap:
                        break
                    pair = text_s[gap:] == text_s[:-gap]
                    a, b = value_s[:-gap][pair], value_s[gap:][pair]
                    keys.append(combine(np.minimum(a, b), np.maximum(a, b)))
                    sets.append(whole[text_s[gap:][pair]])
                yield pa.RecordBatch.from_arrays([pa.array(signed(np.concatenate(keys))), pa.array(signed(np.concatenate(sets)))], ["key", "set"])
    return run


def choose_boundary(list_length: float, percent: int) -> int:
    """The largest size at which sending the pairs of a prefix costs no more than sending its shingles and scanning their lists."""
    n = np.arange(1, 100_000)
    single, double = _prefix(n, percent, 1), _prefix(n, percent, 2)
    cheaper = ROW_COST * double * (double - 1) / 2 <= single * (ROW_COST + list_length)
    return int(n[cheaper].max(initial=0)) if not cheaper.all() else int(n[-1])


def _similar_to_hub(size: int, percent: int):
    """Rows come by hub, the hub's own text first: (a, b) of the texts similar to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            a, b, found = batch.column("a").to_pylist(), batch.column("b").to_pylist(), []
            for start, stop, data, offsets in text_blocks(batch.column("text")):
                text, value = _sets(data, offsets, size)
                ends = np.searchsorted(text, np.arange(stop - start + 1))
                for k in range(stop - start):
                    row, shingles = start + k, value[ends[k]:ends[k + 1]]
                    if a[row] is None:
                        hub, own = b[row], shingles.copy()
                    elif hub == b[row] and len(own):
                        at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
                        shared = int((own[at] == shingles).sum())
                        if 100 * shared >= percent * (len(own) + len(shingles) - shared):
                            found.append(row)
            yield batch.select(["a", "b"]).take(pa.array(found, pa.int64()))
    return run


def _could_link(a: str, b: str, percent: int) -> Column:
    """Sizes and parity bits allow the similarity: differing bits never outnumber the shingles that only one set has."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    few = sum(F.bit_count(F.col(f"{a}.folded")[i].bitwiseXOR(F.col(f"{b}.folded")[i])) for i in range(FOLDED_BITS // 64))
    all_ = F.aggregate(F.zip_with(F.col(f"{a}.bits"), F.col(f"{b}.bits"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda sum_, x: sum_ + x)
    most = (n + m) * (100 - percent)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (few * (100 + percent) <= most) & (all_ * (100 + percent) <= most)


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of sets whose exact similarity suffices.

    Texts travel, not shingles: they are smaller.  Those to compare with one b go to the same task,
    or to several that each get b's text if there are more than HUB_ROWS.
    """
    pairs = stored(pairs, "candidates")
    hubs = pairs.groupBy("b").agg((F.floor(F.count("*") / HUB_ROWS) + 1).cast("int").alias("shares"))
    place = sets.select("set", "doc_id")
    asked = (pairs.join(hubs, "b").join(place, F.col("a") == F.col("set"))
             .select("doc_id", "a", "b", F.pmod(F.xxhash64("a"), F.col("shares")).cast("int").alias("share")))
    asked = asked.union(hubs.join(place, F.col("b") == F.col("set")).select(
        "doc_id", F.lit(None).cast("long").alias("a"), "b", F.explode(F.expr("sequence(0, shares - 1)")).alias("share")))
    rows = (docs.join(asked, "doc_id").select("a", "b", "share", "text").repartition("b", "share")
            .sortWithinPartitions("b", "share", F.col("a").asc_nulls_first()))
    return stored(rows.select("a", "b", "text").mapInArrow(_similar_to_hub(size, percent), "a long, b long"), "links")


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over links) for each row of ``docs``.

    Words are lower-cased (A-Z).  A document's set holds its distinct runs of ``size`` words, or the
    whole sequence if it is shorter.  Documents link if their sets share at least ``percent`` of their
    union.  Without words a document links with nothing.  Repeated rows link with each other; a null
    doc_id gets the component of its equals, or null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    seen = stored(docs.mapInArrow(_describe(size, percent), "doc_id long, set long, n long, bits array<long>, folded array<long>, shingle long, texts long"), "sets")
    rows = seen.where("n is not null").select("doc_id", "set", "n", "bits", "folded")
    sets = stored(rows.where("n > 0 and doc_id is not null").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n", "bits", "folded")]), "distinct-sets")

    least = max(8, rows.count() // FREQUENT)
    often = seen.where("texts is not null").groupBy("shingle").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least)
    listed = (seen.where("n is null and texts is null").join(often, "shingle", "left_anti")
              .groupBy("shingle").agg(F.countDistinct("set").alias("n")).agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0])
    boundary = choose_boundary(listed or 1.0, percent)
    often = often.toPandas()
    frequent = np.zeros(len(often), dtype=[("shingle", np.uint64), ("texts", np.int64)])
    frequent["shingle"], frequent["texts"] = often["shingle"].to_numpy(np.int64).view(np.uint64), often["texts"]
    frequent.sort(order="shingle")

    keys = docs.mapInArrow(_keys(size, percent, boundary, frequent), "key long, set long")
    live = keys.groupBy("key").agg(F.min("set").alias("a"), F.max("set").alias("b"), F.count("*").alias("listed")).where("a < b").select("key", "listed")
    members = stored(keys.join(live, "key").distinct(), "members")
    info = sets.select("set", F.struct("n", "bits", "folded").alias("x"))

    def possible(pairs: DataFrame) -> DataFrame:
        return (pairs.join(info.select(F.col("set").alias("a"), F.col("x").alias("of_a")), "a")
                .join(info.select(F.col("set").alias("b"), F.col("x").alias("of_b")), "b")
                .where(_could_link("of_a", "of_b", percent)).drop("of_a", "of_b"))

    # An edit brings shingles that few other sets have, so the set whose keys are shared most is the least edited.
    middle = members.groupBy("set").agg(F.sum("listed").alias("shared"))
    hubs = members.join(middle, "set").groupBy("key").agg(F.max(F.struct("shared", "set")).alias("x")).select("key", F.col("x.set").alias("b"))
    to_hub = possible(members.join(hubs, "key").where("set != b").groupBy(F.col("set").alias("a"), "b").agg(F.count("*").alias("keys")))
    best = to_hub.groupBy("a").agg(F.max(F.struct("keys", "b")).alias("x")).select("a", "x.b")
    links = _verified(best, docs, sets, size, percent)

    groups = connected(links)
    placed = members.join(groups, F.col("set") == F.col("node"), "left").select("key", "set", F.coalesce("root", "set").alias("root"))
    split = placed.groupBy("key").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r < s").select("key")
    placed = stored(placed.join(split, "key"), "split-keys")
    placed = placed.join(info, "set")
    a, b = placed.alias("p"), placed.alias("q")
    across = (a.join(b, (F.col("p.key") == F.col("q.key")) & (F.col("p.set") < F.col("q.set")) & (F.col("p.root") != F.col("q.root"))
                     & _could_link("p.x", "q.x", percent))
              .select(F.col("p.set").alias("a"), F.col("q.set").alias("b")).distinct())
    groups = connected(links.union(_verified(across, docs, sets, size, percent)))

    roots = sets.join(groups, F.col("set") == F.col("node"), "left").select("set", "doc_id", F.coalesce("root", "set").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = roots.join(smallest, "root").select("set", "component_id")
    return (rows.join(component, "set", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its group; rows with a null doc_id stay, repeated rows once."""
    first = link_documents(docs).where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, docs["doc_id"].cast("long") == F.col("_first"), "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null"))
