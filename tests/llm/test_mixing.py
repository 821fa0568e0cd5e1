"""Targets against step-by-step resharing; the mix against its targets."""

import random
import re

from pyspark.sql import functions as F

from memberflow.llm.mixing import document_sizes, mix_documents, mix_pieces, source_targets


def reshared(sizes, weights=(3, 1, 2), total=1.5, most=2.0):
    """Reshare the excess over the caps until no source is above its own."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, stopped = total * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in stopped]
        share = {s: left * w[s] / sum(w[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return stopped | share
        for s in over:
            stopped[s] = most * sizes[s]
            left -= stopped[s]


def made_up(seed, n=400):
    r = random.Random(seed)
    rows = [(i, " \t".join(["w"] * int(r.paretovariate(0.9))), r.choice(["a", "a", "a", "a", "b", "Ω", "z", None, "", "\U0001F600"])) for i in range(n)]
    return rows + [(n, None, "a"), (n + 1, "", "empty"), (n + 2, "x " * 3000, "long"), (n + 3, "one two three", "tiny")]


def test_mix_meets_the_targets(spark):
    for seed in (1, 2, 3):
        rows = made_up(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
        size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
        by_source = {}
        for i, _, s in rows:
            by_source[s] = by_source.get(s, 0) + size[i]
        sizes = document_sizes(docs)
        targets = source_targets(sizes)
        want = reshared(by_source)
        got = {r.source: r.target for r in targets.collect()}
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 * max(1, want[s]) for s in want)
        pieces = mix_pieces(sizes, targets, slots=256).collect()
        taken, source_of = {}, {i: s for i, _, s in rows}
        for p in pieces:
            assert 0 <= p.first_word and p.first_word + p.n_words <= size[p.doc_id]
            taken[p.doc_id] = taken.get(p.doc_id, 0) + p.n_words
        assert all(n <= 2 * size[i] for i, n in taken.items())
        for s in want:
            assert abs(sum(n for i, n in taken.items() if source_of[i] == s) - want[s]) <= 1
        # any stretch of the schedule is close to the shares
        half = sorted({p.slot for p in pieces})[len({p.slot for p in pieces}) // 2]
        early = sum(p.n_words for p in pieces if p.slot < half and source_of[p.doc_id] == "a")
        assert abs(early - want["a"] / 2) < 0.1 * want["a"] + 50


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, size string, row int"
    assert mix_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, None, None, None), (1, "a b", "s", "x", 1), (1, "a b", "s", "x", 1), (2, None, "s", "x", 1)]
    mixed = mix_documents(spark.createDataFrame(rows, schema))
    assert mixed.columns == ["doc_id", "text", "source", "size", "row"]
    assert mixed.where("text is null").count() == 2 and mixed.where(F.col("doc_id") == 1).count() >= 2
