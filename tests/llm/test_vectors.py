"""Hard negatives and clusters against plain versions over small made-up vectors."""

import math
import random

from pyspark.sql import functions as F

from memberflow.llm import hard_negatives
from memberflow.llm.clustering import cluster_vectors
from memberflow.llm.hard_negatives import mine_hard_negatives
from memberflow.llm.vectors import integer_vector

SCHEMA = "vec_id long, label int, vector array<long>, score string, anchor_id long"


def made_up_vectors(seed, n=300, width=6):
    """Vectors around a few centres, of which some are equal."""
    r = random.Random(seed)
    centres = [[r.randint(-40, 40) for _ in range(width)] for _ in range(4)]
    return [(i, r.randrange(3), [x + r.choice([0, 0, r.randint(-30, 30)]) for x in r.choice(centres)]) for i in range(n)]


def plain_negatives(rows, every, positives, negatives, low, high):
    out = set()
    for a, label, v in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [x for x in scored if x[2] != label and low * -s <= 100 * -x[0] <= high * -s][:negatives]
            out |= {(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fits, 1)}
    return out


def test_hard_negatives_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 10)
    for seed, width in ((1, 6), (2, 1)):
        rows = made_up_vectors(seed, width=width)
        df = spark.createDataFrame([(*row, "x", 1) for row in rows + rows[:5]] + [(None, 1, [1], "x", 1), (900, None, [1], "x", 1), (950, 1, None, "x", 1)], SCHEMA)
        got = mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_negatives(rows, 10, 5, 3, 50, 95)
    assert mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_search_stops_early_and_stays_exact():
    """Two strong components: the threshold ends the search before all rows are scored."""
    import numpy as np
    r = np.random.default_rng(5)
    vectors = np.column_stack([r.integers(-10_000, 10_000, (20_000, 2)), r.integers(-3, 3, (20_000, 4))])
    lists, scored = hard_negatives.SortedLists(vectors), []

    def accepts(windows, rows):
        scored.append(len(rows))
        return np.ones((len(windows), len(rows)), dtype=bool)
    low, high = np.array([hard_negatives.NONE]), np.array([10 ** 15])
    _, score, ids = hard_negatives.best_in_windows(lists, vectors, np.arange(20_000), accepts, vectors[:1], low, high, 4)
    every = vectors @ vectors[0]
    want = np.lexsort((np.arange(20_000), -every))[:4]
    assert ids.tolist() == want.tolist() and score.tolist() == every[want].tolist() and sum(scored) < 15_000


def plain_clusters(vectors, centroids, rounds):
    far = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c))
    for _ in range(rounds):
        of = [nearest(v) for v in vectors]
        for c in set(of):
            members = [v for v, k in zip(vectors, of) if k == c]
            centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    return [(nearest(v), far(v, centroids[nearest(v)])) for v in vectors], centroids


def test_clusters_match_a_plain_loop(spark):
    rows = made_up_vectors(3)
    starts = [rows[0][2], rows[0][2], rows[7][2], rows[8][2], [9_999] * 6]
    df = spark.createDataFrame([(*row, "x", 1) for row in rows] + [(None, 1, rows[3][2], "x", 1), (7, 1, None, "x", 1)], SCHEMA)
    vectors = [row[2] for row in rows] + [rows[3][2]]
    for rounds in (0, 2, 30):
        want, centroids = plain_clusters(vectors, [list(c) for c in starts], rounds)
        got = cluster_vectors(df, starts, rounds).collect()
        assert sorted((r.vec_id if r.vec_id is not None else -1, r.cluster, r.distance) for r in got) == sorted(
            (i, *found) for i, found in zip([*range(len(rows)), -1], want))
        assert {r.inertia for r in got} == {sum(d for _, d in want)}
        assert all(r.centroid == centroids[r.cluster] and r.cluster_inertia == sum(d for c, d in want if c == r.cluster) for r in got)
    assert cluster_vectors(df, [], 3).count() == cluster_vectors(df.limit(0), starts, 3).count() == 0


def test_integer_vectors(spark):
    rows = [(0, [0.5, -0.001]), (1, None), (2, [1.0, None]), (3, [math.nan]), (4, [math.inf]), (5, [-math.inf]), (6, [])]
    df = spark.createDataFrame(rows, "i int, v array<float>").select("i", integer_vector(F.col("v"), 256).alias("v"))
    assert {r.i: r.v for r in df.collect()} == {0: [128, -1], 1: None, 2: None, 3: None, 4: None, 5: None, 6: []}
