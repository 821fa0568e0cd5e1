"""Laws of the cleaning rules, over many generated values at once."""

import random
import string

from pyspark.sql import functions as F

from memberflow.functions.members import (
    canonical_member_id, clean_goal_set, email_error, goals_error, normalise_email,
)
from memberflow.schemas import GOAL_CODES


def _emails(rng, n):
    alphabet = string.ascii_letters + string.digits + "@.._-+ \t"
    out = []
    for _ in range(n):
        local = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))
        domain = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))
        out.append(local + rng.choice(["@", "", "@@"]) + domain)
    return out


def test_case_and_padding_never_change_emails(spark):
    rng = random.Random(11)
    rows = []
    for e in _emails(rng, 3000):
        pad = rng.choice(["", " ", "\t", "  \n", "\x0b "])
        rows.append((e, pad + e.upper() + pad[::-1]))
    df = spark.createDataFrame(rows, "a string, b string")
    bad = df.filter((normalise_email(F.col("a")) != normalise_email(F.col("b")))
                    | ~F.coalesce(email_error(F.col("a")).eqNullSafe(email_error(F.col("b"))), F.lit(False)))
    assert bad.count() == 0, bad.limit(5).collect()


def test_case_and_leading_zeros_never_change_member_ids(spark):
    rng = random.Random(5)
    widths = (8, 4, 4, 4, 12)
    rows = []
    for _ in range(2000):
        groups = ["".join(rng.choice("0123456789abcdef") for _ in range(w)) for w in widths]
        stripped = [g.lstrip("0") or "0" for g in groups]
        rows.append(("-".join(groups), "-".join(s.upper() for s in stripped)))
    df = spark.createDataFrame(rows, "a string, b string")
    pairs = df.select(canonical_member_id(F.col("a")).alias("a"), canonical_member_id(F.col("b")).alias("b"))
    assert pairs.filter(F.col("a").isNull() | (F.col("a") != F.col("b"))).count() == 0
    assert pairs.filter(F.col("a") != F.lower(F.col("a"))).count() == 0


def test_order_and_repeats_never_change_goal_sets(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(2000):
        goals = rng.sample(GOAL_CODES, rng.randint(0, 5))
        shuffled = goals + rng.sample(goals, len(goals) // 2)
        rng.shuffle(shuffled)
        rows.append((goals, shuffled))
    df = spark.createDataFrame(rows, "a array<string>, b array<string>")
    got = df.select(clean_goal_set(F.col("a")).alias("a"), clean_goal_set(F.col("b")).alias("b"),
                    goals_error(F.col("a")).alias("ea"), goals_error(F.col("b")).alias("eb"))
    assert got.filter((F.col("a") != F.col("b")) | ~F.col("ea").eqNullSafe(F.col("eb"))).count() == 0
    order = {c: i for i, c in enumerate(GOAL_CODES)}
    for r in got.collect():
        assert r["a"] == sorted(r["a"], key=order.get)
