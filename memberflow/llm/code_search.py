"""Exact nearest neighbours of binary codes in Hamming distance, by incremental multi-index hashing.

A code of 64 bits is cut into four segments of 16, each with its own index.  A code within
distance 4 * (r + 1) - 1 of the query differs by at most r bits in some segment.  So the search
looks up all segment values within r bits, r = 0, 1, 2 ..., until it holds k codes no farther than
the distance already covered: nothing unseen can be nearer.

Rows and queries are dealt to blocks; each task answers one block of queries from one block of
rows, and the k best per query are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, BITS = 4, 16
#: Rows and queries in a block, on average.
ROW_BLOCK, QUERY_BLOCK = 1 << 17, 1 << 12


def sign_code(embedding: Column) -> Column:
    """64 bits: bit i is set if the i-th component is positive.  Missing components count as zero; null gives null."""
    value = F.lit(0).cast("long")
    for i in range(64):
        value = value.bitwiseOR(F.when(F.coalesce(F.get(embedding, F.lit(i)), F.lit(0.0)) > 0, F.lit(1 << i if i < 63 else -(1 << 63)))
                                .otherwise(F.lit(0)).cast("long"))
    return F.when(embedding.isNotNull(), value)


@lru_cache(maxsize=BITS + 1)
def _masks(radius: int) -> np.ndarray:
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(BITS), radius)], dtype=np.int64)


class SegmentIndex:
    """The distinct codes of one block, by segment value."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        order = np.lexsort((ids, codes))
        self.ids = ids[order]
        self.codes, self.first, self.copies = np.unique(codes[order], return_index=True, return_counts=True)
        self.order, self.bounds = [], []
        for s in range(SEGMENTS):
            part = self._part(self.codes, s)
            self.order.append(np.argsort(part, kind="stable"))
            self.bounds.append(np.searchsorted(part[self.order[s]], np.arange((1 << BITS) + 1)))

    @staticmethod
    def _part(codes: np.ndarray, segment: int) -> np.ndarray:
        return ((codes >> np.uint64(segment * BITS)) & np.uint64((1 << BITS) - 1)).astype(np.int64)

    def nearest(self, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """ids and distances of the k nearest rows, ties by id."""
        seen = np.zeros(len(self.codes), dtype=bool)
        found, distance = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(BITS + 1):
            for s in range(SEGMENTS):
                values = self._part(np.array([code]), s)[0] ^ _masks(radius)
                a, b = self.bounds[s][values], self.bounds[s][values + 1]
                a, size = a[a < b], (b - a)[a < b]
                at = self.order[s][np.repeat(a - (np.cumsum(size) - size), size) + np.arange(size.sum())]
                at = at[~seen[at]]
                seen[at] = True
                found = np.append(found, at)
                distance = np.append(distance, np.bitwise_count(self.codes[at] ^ code))
            if self.copies[found[distance <= SEGMENTS * (radius + 1) - 1]].sum() >= k:
                break
        # whole groups of equal distance, nearest first, of which each code gives its k smallest ids
        order = np.argsort(distance, kind="stable")
        enough = np.searchsorted(np.cumsum(self.copies[found[order]]), k)
        order = order[distance[order] <= distance[order[min(enough, len(order) - 1)]]] if len(order) else order
        size = np.minimum(self.copies[found[order]], k)
        rows = np.repeat(self.first[found[order]] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        ids, far = self.ids[rows], np.repeat(distance[order], size)
        best = np.lexsort((ids, far))[:k]
        return ids[best], far[best]


def _search(k: int):
    def run(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "distance": []}
        if len(rows):
            index = SegmentIndex(rows["code"].to_numpy().view(np.uint64), rows["vec_id"].to_numpy())
            for code, same in queries.groupby("code")["query_id"]:
                ids, far = index.nearest(np.array([code], np.int64).view(np.uint64)[0], k + 1)
                for query in same:
                    other = ids != query
                    out["query_id"].append(np.full(min(k, other.sum()), query))
                    out["vec_id"].append(ids[other][:k])
                    out["distance"].append(far[other][:k])
        return pd.DataFrame({n: np.concatenate(v).astype(np.int64) if v else np.zeros(0, np.int64) for n, v in out.items()})
    return run


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id, distance: the k rows of ``codes`` nearest to each query, itself left out.

    Both have vec_id and code (long).  Rows with a null in either are left out, and repeated rows
    count once.  Ties go to the smaller vec_id.
    """
    codes, queries = (x.select(F.col("vec_id").cast("long").alias("vec_id"), "code").dropna().distinct() for x in (codes, queries))
    n, m = codes.count() // ROW_BLOCK + 1, queries.count() // QUERY_BLOCK + 1
    block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = queries.select(F.col("vec_id").alias("query_id"), "code", block(m).alias("q")).withColumn("r", every(n))
    rows = codes.select("vec_id", "code", block(n).alias("r")).withColumn("q", every(m))
    found = (asked.groupBy("q", "r").cogroup(rows.groupBy("q", "r"))
             .applyInPandas(_search(k), "query_id long, vec_id long, distance long"))
    nearest = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")
