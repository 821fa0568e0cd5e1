"""Audit a stored member table against the constraints of the store and the loader."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.functions.members import (
    canonical_member_id, email_error, goals_unknown, name_error, normalise_email,
)
from memberflow.schemas import GOAL_CODES, MEMBER_STATUSES
from memberflow.sources.store import goal_tokens, has_profile

#: Rules in report order.
AUDIT_RULES = (
    "id_unique", "email_unique", "id_null", "email_null", "full_name_null", "status_null", "registered_at_null",
    "email_length", "full_name_length", "status_length", "goals_length", "status_enum", "id_format",
    "email_valid", "name_valid", "goals_valid", "dob_past",
)

#: Column limits of the stored layout.
EMAIL_COLUMN_CHARS = 320
FULL_NAME_COLUMN_CHARS = 120
STATUS_COLUMN_CHARS = 20
GOALS_COLUMN_CHARS = 255


def _shared_rows(store: DataFrame, key: Column, rule: str) -> DataFrame:
    """Rows whose key another row holds too (null keys never collide), as one rule row."""
    per_key = store.select(key.alias("k")).filter(F.col("k").isNotNull()).groupBy("k").count()
    return (per_key.filter(F.col("count") > 1)
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations"))
            .select(F.lit(rule).alias("rule"), "violations"))


def row_rule_checks(as_of: Column, codes: Sequence[str] = GOAL_CODES) -> dict[str, Column]:
    """Per-row rules: each a boolean that is true when the row breaks it."""
    canon = canonical_member_id(F.col("id"))
    profile = has_profile(F.col("goals"))
    tokens = goal_tokens(F.col("goals"))
    return {
        "id_null": F.col("id").isNull(),
        "email_null": F.col("email").isNull(),
        "full_name_null": F.col("full_name").isNull(),
        "status_null": F.col("status").isNull(),
        "registered_at_null": F.col("registered_at").isNull(),
        "email_length": F.length("email") > EMAIL_COLUMN_CHARS,
        "full_name_length": F.length("full_name") > FULL_NAME_COLUMN_CHARS,
        "status_length": F.length("status") > STATUS_COLUMN_CHARS,
        "goals_length": F.length("goals") > GOALS_COLUMN_CHARS,
        "status_enum": ~F.coalesce(F.col("status").isin(*MEMBER_STATUSES), F.lit(False)),
        "id_format": canon.isNull() | (canon != F.col("id")),
        "email_valid": email_error(F.col("email")).isNotNull(),
        "name_valid": name_error(F.col("full_name")).isNotNull(),
        "goals_valid": profile & (goals_unknown(tokens, codes) | (F.size(tokens) == 0)),
        "dob_past": profile & F.col("date_of_birth").isNotNull() & (F.col("date_of_birth") >= as_of),
    }


def audit_store(store: DataFrame, as_of: Column, codes: Sequence[str] = GOAL_CODES) -> DataFrame:
    """One row per rule, always all of them, with the number of rows breaking it.

    Row rules are conditional counts in a single aggregation (one scan);
    uniqueness of id and of normalised email are two grouped counts.  The
    three parts are unioned, so no part is replicated.
    """
    checks = row_rule_checks(as_of, codes)
    names = list(checks)
    counts = store.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    stacked = F.stack(F.lit(len(names)), *[x for n in names for x in (F.lit(n), F.col(n).cast("bigint"))])
    row_rules = counts.select(stacked.alias("rule", "violations"))
    return (_shared_rows(store, F.col("id"), "id_unique")
            .unionByName(_shared_rows(store, normalise_email(F.col("email")), "email_unique"))
            .unionByName(row_rules))


def email_collisions(store: DataFrame) -> DataFrame:
    """Normalised emails held by two or more stored rows, with their ids and spellings.

    Emails are counted first (partially aggregated); only the rows of
    colliding emails are gathered into lists, so the million unique emails
    never build a list.
    """
    keyed = store.select(normalise_email(F.col("email")).alias("email_norm"), "id", "email")
    colliding = keyed.groupBy("email_norm").count().filter(F.col("count") >= 2).select("email_norm")
    return (keyed.join(colliding, "email_norm", "left_semi")
            .groupBy("email_norm")
            .agg(F.count("*").alias("rows"), F.sort_array(F.collect_list("id")).alias("ids"),
                 F.sort_array(F.collect_set("email")).alias("spellings")))
