"""Hard negatives for contrastive training: rows of another label that score nearly as high as a true match.

The score of two vectors is their inner product, in integers.  It is searched by the threshold
algorithm.  Each block of rows keeps one list per dimension, sorted by that component.  An anchor
reads the list of each dimension from the end that its own sign favours, and every row met there is
scored in full.  No row that is still unseen can score more than the anchor does with the components
read last.  Once this threshold is strictly below the last score that a window of scores still
needs, that window is complete.

The anchors of a task read the lists together, so that rows are scored by one matrix product.  On
vectors without structure the threshold falls slowly and most rows are scored; on vectors with a few
strong components most are not.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberflow.llm.storage import stored
from memberflow.llm.vectors import matrix

#: Rows and anchors that meet in one task, on average.
ROW_BLOCK, ANCHOR_BLOCK = 1 << 16, 1 << 13
#: Windows searched together, rows scored at once, and entries first read from each list.
TOGETHER, AT_ONCE, FIRST_DEPTH = 512, 1 << 13, 64
NONE = np.iinfo(np.int64).min

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
_FOUND_ARROW = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")])


class SortedLists:
    """For each dimension, the rows of a block from the least component to the greatest."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def reached(self, anchors: np.ndarray, first: int, last: int) -> np.ndarray:
        """The rows between two depths of the lists, from the ends that the anchors' signs favour."""
        n = len(self.order)
        top, bottom = self.order[n - last:n - first], self.order[first:last]
        return np.unique(np.concatenate([top[:, (anchors > 0).any(axis=0)].ravel(), bottom[:, (anchors < 0).any(axis=0)].ravel()]))

    def threshold(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        """The most that a row below this depth in every list can score with each anchor."""
        return np.maximum(anchors, 0) @ self.values[-depth] + np.minimum(anchors, 0) @ self.values[depth - 1]


def _first_of_each(window: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best entries of each window: higher scores first, then smaller ids."""
    order = np.lexsort((vec_id, -score, window))
    window, score, vec_id = window[order], score[order], vec_id[order]
    starts = np.flatnonzero(np.diff(window, prepend=-1))
    rank = np.arange(len(window)) - np.repeat(starts, np.diff(starts, append=len(window)))
    return window[rank < k], score[rank < k], vec_id[rank < k]


def best_in_windows(lists: SortedLists, vectors: np.ndarray, ids: np.ndarray, accepts, anchors: np.ndarray,
                    low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Per window the k best rows that score from ``low`` to ``high`` with its anchor: window, score, vec_id.

    ``accepts(windows, rows)`` says which rows may answer which windows.
    """
    # doubles multiply faster and are exact up to 2**53
    exact = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] < 2 ** 53
    kind = np.float64 if exact else np.int64
    found = (np.zeros(0, np.int64),) * 3
    least = np.full(len(anchors), NONE)
    seen, active, depth = np.zeros(len(vectors), dtype=bool), np.arange(len(anchors)), 0
    while depth < len(vectors) and len(active):
        upto = min(len(vectors), max(FIRST_DEPTH, 4 * depth))
        new = lists.reached(anchors[active], depth, upto)
        new = new[~seen[new]]
        seen[new], depth = True, upto
        for i in range(0, len(new), AT_ONCE):
            rows = new[i:i + AT_ONCE]
            score = (anchors[active].astype(kind) @ vectors[rows].T.astype(kind)).astype(np.int64)
            fits = accepts(active, rows) & (score >= low[active, None]) & (score <= high[active, None])
            score[~fits] = NONE
            enough = np.partition(score, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(active), NONE)
            w, r = np.nonzero(fits & (score >= np.maximum(enough, least[active])[:, None]))
            found = _first_of_each(*(np.concatenate(x) for x in zip(found, (active[w], score[w, r], ids[rows[r]]))), k)
            full = np.bincount(found[0], minlength=len(anchors)) == k
            last = np.flatnonzero(np.diff(found[0], append=-1))
            least[found[0][last]] = np.where(full[found[0][last]], found[1][last], NONE)
        bound = lists.threshold(anchors[active], depth)
        active = active[(bound >= least[active]) & (bound >= low[active])]
    return found


def _search(k: int, same_label: bool, percent: tuple[int, int] | None):
    def run(asked: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and asked.num_rows:
            vectors = matrix(rows["vector"])
            anchors = matrix(asked["anchor"], vectors.shape[1])
            vectors = np.pad(vectors, ((0, 0), (0, anchors.shape[1] - vectors.shape[1])))
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            own, label = asked["anchor_id"].to_numpy(), asked["anchor_label"].to_numpy()
            low, high = np.full(len(own), NONE + 1), np.full(len(own), np.iinfo(np.int64).max)
            if percent:
                positive = asked["positive_score"].to_numpy()
                low, high = -(-percent[0] * positive // 100), percent[1] * positive // 100
            lists = SortedLists(vectors)
            for i in range(0, len(own), TOGETHER):
                some = slice(i, i + TOGETHER)
                accepts = lambda w, r: (((label[some][w, None] == labels[r]) == same_label) & (own[some][w, None] != ids[r]))
                w, score, vec_id = best_in_windows(lists, vectors, ids, accepts, anchors[some], low[some], high[some], k)
                kept = asked.slice(i, TOGETHER).select(["anchor_id", "positive_id", "positive_score"]).take(pa.array(w))
                out.append(kept.append_column("vec_id", pa.array(vec_id)).append_column("score", pa.array(score)).cast(_FOUND_ARROW))
        return pa.concat_tables(out) if out else _FOUND_ARROW.empty_table()
    return run


def _best(asked: DataFrame, rows: DataFrame, k: int, same_label: bool, percent: tuple[int, int] | None = None) -> DataFrame:
    """The k best rows for every row of ``asked``, with their rank: each block of anchors meets each block of rows."""
    n = rows.count() // ROW_BLOCK + rows.sparkSession.sparkContext.defaultParallelism
    m = asked.count() // ANCHOR_BLOCK + 1
    block = lambda key, blocks: F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = asked.withColumn("_a", block("anchor_id", m)).withColumn("_r", every(n))
    rows = rows.withColumn("_r", block("vec_id", n)).withColumn("_a", every(m))
    found = asked.groupBy("_a", "_r").cogroup(rows.groupBy("_a", "_r")).applyInArrow(_search(k, same_label, percent), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its best matches of the same label, the best rows of other labels just below that match.

    ``rows`` has vec_id (long), label (int) and vector (array of long).  A negative scores between the
    two given percentages of its positive's score.  Higher scores come first, then smaller ids.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null in one of the three columns are left out, and repeated rows count once.  A row
    never answers an anchor with its own vec_id.  Missing components of short vectors count as zero.
    Scores are exact while they fit a long.
    """
    rows = stored(rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                              F.col("vector").cast("array<long>").alias("vector")).dropna().distinct(), "vectors")
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"),
                                           F.col("vector").alias("anchor"))
    none = F.lit(None).cast("long")
    matches = _best(anchors.select("*", none.alias("positive_id"), none.alias("positive_score")), rows, positives, True)
    matches = stored(matches.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "matches")
    found = _best(anchors.join(matches, "anchor_id"), rows, negatives, False, percent)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
