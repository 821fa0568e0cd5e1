"""Similarity groups against all-pairs comparison of made-up texts."""

import random
import re

import pytest

from memberflow.llm import ngram_join
from memberflow.llm.ngram_join import keep_one_per_group, link_documents


def made_up(seed):
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdef") for _ in range(3))
    common, docs = [word() for _ in range(12)], []
    for _ in range(50):
        base = [word() for _ in range(r.choice([1, 3, 9, 12, 30, 60, 120]))] + common * r.randint(0, 1)
        for _ in range(r.choice([1, 1, 2, 6])):
            text = list(base)
            for _ in range(r.randint(0, 2)):
                text[r.randrange(len(text))] = word()
            docs.append("\n ".join(text).title() if r.random() < 0.3 else " ".join(text))
    return list(enumerate(docs + [None, "", docs[5], docs[5]]))


def brute_force(docs, size, percent):
    sets = {}
    for i, t in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("boundary", [None, 0, 70])
def test_groups_match_brute_force(spark, monkeypatch, boundary):
    if boundary is not None:
        monkeypatch.setattr(ngram_join, "choose_boundary", lambda *_: boundary)
    docs = made_up(9)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in link_documents(df, 4, 85).collect()}
    want = brute_force(docs, 4, 85)
    assert len({c for _, c in want.values()}) < len(docs) - 20
    assert {k: (got[k], want[k]) for k in want if got[k] != want[k]} == {}


def test_edited_copies_meet_their_source_and_not_each_other(spark, monkeypatch):
    """Every copy has its own edits: similar to the source, yet not to most other copies."""
    compared, verified = [], ngram_join._verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)
    monkeypatch.setattr(ngram_join, "_verified", counted)
    source = [f"w{i}" for i in range(120)]
    docs = [(0, " ".join(source))]
    for k in range(1, 121):
        docs.append((k, " ".join(source[:k % 110] + [f"edit{k}"] + source[k % 110 + 1:k % 110 + 6] + [f"more{k}"] + source[k % 110 + 7:])))
    got = link_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), 4, 85).collect()
    assert {x.doc_id: x.component_id for x in got} == {i: c for i, (_, c) in brute_force(docs, 4, 85).items()} == dict.fromkeys(range(121), 0)
    assert sum(compared) < 3 * len(docs)


def test_odd_rows(spark):
    schema = "doc_id long, text string, set string, n int, key int"
    text = "one two three four five six seven"
    rows = [(None, text, "x", 1, 1), (None, None, "x", 1, 1), (1, text, "x", 1, 1), (1, text, "x", 1, 1), (2, text, None, None, None)]
    assert keep_one_per_group(spark.createDataFrame([], schema)).count() == 0
    kept = keep_one_per_group(spark.createDataFrame(rows, schema))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1] and kept.columns == ["doc_id", "text", "set", "n", "key"]
