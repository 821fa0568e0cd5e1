"""Benchmark items in documents and repeated lines, against brute-force versions on made-up texts."""

import random
from collections import Counter

from memberflow.llm.decontamination import drop_contaminated, find_items
from memberflow.llm.line_dedup import remove_repeated_lines


def bag(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_items_are_found(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    items = [(k, [word() for _ in range(r.choice([5, 8, 15, 30, 59]))]) for k in range(12)]
    docs, want = [], set()
    for d in range(80):
        text = [word() for _ in range(r.randint(0, 120))]
        if d % 2:
            k, item = r.choice(items)
            passage = list(item)
            if d % 4 == 3 and len(item) > 50:
                passage[r.randrange(len(item))] = "edited"
            at = r.randint(0, len(text))
            text[at:at] = passage
        docs.append((d, " \n".join(text).title()))
        for k, item in items:
            for i in range(max(1, len(text) - len(item) + 1)):
                a, b = bag(text[i:i + len(item)]), bag(item)
                if sum((a & b).values()) >= 0.8 * sum((a | b).values()) > 0:
                    want.add((d, k))
    df = spark.createDataFrame(docs + [(90, None), (91, "")], "doc_id long, text string")
    table = spark.createDataFrame([(k, " ".join(i)) for k, i in items] + [(50, None), (51, " ")], "item_id long, text string")
    assert len(want) >= 40
    assert {(x.doc_id, x.item_id) for x in find_items(df, table).collect()} == want
    assert drop_contaminated(df, table).count() == 82 - len({d for d, _ in want})


def test_repeated_lines_match_brute_force(spark):
    r = random.Random(6)
    pool = ["".join(r.choice("abcd é") for _ in range(r.choice([3, 19, 20, 21, 40, 90]))) for _ in range(25)]
    docs = []
    for d in range(60):
        lines = []
        for _ in range(r.randint(0, 6)):
            x = r.choice(pool)
            i, kind = r.randrange(len(x)), r.randrange(6)
            lines.append([x, x, x[:i] + x[i + 1:], x[:i] + "z" + x[i:], x[:i] + "y" + x[i + 1:], ""][kind])
        docs.append((d, "\n".join(lines)))

    def close(a, b):
        if a == b:
            return True
        if min(len(a), len(b)) < 20 or abs(len(a) - len(b)) > 1:
            return False
        p = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[p + (len(a) >= len(b)):] == b[p + (len(b) >= len(a)):]
    want, seen = {}, []
    for d, text in docs:
        gone = []
        for n, line in enumerate(text.split("\n")):
            if line.strip():
                if any(close(line, s) for s in seen):
                    gone.append(n)
                seen.append(line)
        want[d] = (gone, "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {x.doc_id: (x.removed, x.kept) for x in remove_repeated_lines(df).collect()}
    assert sum(len(g) for g, _ in want.values()) > 50
    assert {k: (got[k], want[k]) for k in want if got[k] != want[k]} == {}


def test_odd_rows(spark):
    schema = "doc_id long, text string, line string, item_id int, removed int"
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    for rows in ([], [(None, "a b c d e f", "x", 1, 1), (None, None, "x", 1, 1), (1, "a", None, 1, 1), (1, "a", None, 1, 1)]):
        df = spark.createDataFrame(rows, schema)
        assert remove_repeated_lines(df).count() == len(rows)
        assert drop_contaminated(df, items).columns == df.columns
        assert drop_contaminated(df, items.limit(0)).count() == len(rows)
