"""Repeated bytes and passages against a brute-force search over small made-up texts."""

import random
import re

from memberflow.llm.byte_dedup import remove_repeated_bytes
from memberflow.llm.passage_dedup import remove_repeated_passages


def made_up_docs(seed, alphabet, sep, n=60):
    """Texts that share and edit passages; also null, empty, long uniform and repeated texts."""
    r = random.Random(seed)
    pool = [[r.choice(alphabet) for _ in range(r.randint(5, 60))] for _ in range(12)]
    texts = []
    for _ in range(n):
        parts = [x for _ in range(r.randint(0, 6)) for x in r.choice(pool)]
        for _ in range(r.randint(0, 2)):
            if parts:
                parts[r.randrange(len(parts))] = r.choice(alphabet)
        texts.append(sep.join(parts))
    texts += [None, "", sep.join(["é"] * 90), sep.join(["é"] * 95), texts[0], sep.join(texts[:8])]
    return list(enumerate(texts, start=-3))


def brute_force(docs, units, length, within):
    seen, out = {}, {}
    for doc_id, text in sorted(docs):
        u = units(text)
        gone, own = set(), {}
        for i in range(len(u) - length + 1):
            w = tuple(u[i:i + length])
            if w in seen or within and w in own:
                gone.update(range(i, i + length))
            own[w] = i
        seen.update(own)
        out[doc_id] = (len(u), len(gone), [x for i, x in enumerate(u) if i not in gone],
                       sum(i - 1 not in gone for i in gone))
    return out


def test_repeated_bytes_match_brute_force(spark):
    for seed, alphabet in ((1, "ab"), (2, "abcdefgh ñ\n")):
        docs = made_up_docs(seed, alphabet, "")
        df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
        got = {r.doc_id: (r.n_bytes, r.n_removed, list(bytes(r.kept)), len(r.removed)) for r in remove_repeated_bytes(df, 20).collect()}
        assert got == brute_force(docs, lambda t: list((t or "").encode()), 20, within=True)


def test_repeated_passages_match_brute_force(spark):
    for seed, alphabet in ((3, ["a", "b"]), (4, ["one", "two", "Two", "é,", "x y", "six"])):
        docs = made_up_docs(seed, alphabet, " \n")
        df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept, len(r.removed)) for r in remove_repeated_passages(df, 12).collect()}
        want = brute_force(docs, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or ""), 12, within=False)
        assert got == {k: (a, b, " ".join(c), d) for k, (a, b, c, d) in want.items()}


def test_odd_rows(spark):
    """Null and repeated ids, an empty table, and extra columns with clashing names."""
    schema = "doc_id long, text string, runs string, removed int, anchor long"
    text = "w " * 30 + "end"
    rows = [(None, text, "x", 1, 1), (None, text, "x", 1, 1), (1, text, "x", 1, 1), (1, text, "x", 1, 1), (2, None, None, None, None)]
    for op, size in ((remove_repeated_bytes, 20), (remove_repeated_passages, 12)):
        assert op(spark.createDataFrame([], schema), size).count() == 0
        assert op(spark.createDataFrame(rows, schema), size).count() == len(rows)
