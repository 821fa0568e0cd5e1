"""The history of the stored member table, from the feed of whole-row saves.

A save inserts a member or replaces the row with its id.  Everything here follows from each save and
the row that it replaced: the versions of a member, the domain event that a save stands for, and what
was wrong with the table on any day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberflow.functions.members import clean_goal_set, normalise_email, trim_name, utc_date
from memberflow.operators.audit import AUDIT_RULES, row_rule_checks
from memberflow.operators.sequences import BLOCKS, block_of, with_neighbour, with_sum_before
from memberflow.plans.reuse import no_reuse
from memberflow.schemas import GOAL_CODES, MEMBER_COLUMNS, MEMBER_ONBOARDED, MEMBER_REGISTERED
from memberflow.sources.store import goal_tokens, has_profile, stored_row_problem
from memberflow.sources.tables import distinct_commands

Keep = Callable[[DataFrame], DataFrame]


def _rows_in_order(store: DataFrame, saves: DataFrame) -> DataFrame:
    """Stored rows and distinct saves, with ``at``: the save's number; stored rows come before all saves."""
    first = saves.agg(F.min("save_seq")).first()[0] or 0
    stored = store.select(*MEMBER_COLUMNS, F.lit(None).cast("long").alias("save_seq"), F.lit(None).cast("timestamp").alias("saved_at"),
                          F.lit(first - 1).cast("long").alias("at"))
    return stored.unionByName(distinct_commands(saves, "save_seq").select(*MEMBER_COLUMNS, "save_seq", "saved_at", F.col("save_seq").alias("at")))


def member_history(store: DataFrame, saves: DataFrame, reuse: Keep = no_reuse, blocks: int = BLOCKS) -> DataFrame:
    """Every version of each member: ``id, version`` (from 1), the member columns, ``saved_at, from_seq, until_seq``.

    A save that changes nothing makes no version.  ``until_seq`` is null for the current version.
    """
    rows = reuse(_rows_in_order(store, saves))
    block = block_of("at", rows, blocks)
    before = reuse(with_neighbour(rows, "id", "at", MEMBER_COLUMNS, "_before", block, following=False))
    changed = before.filter(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*MEMBER_COLUMNS))).drop("_before")
    numbered = reuse(with_sum_before(changed.withColumn("_one", F.lit(1)), "id", "at", "_one", "_earlier", block).drop("_one"))
    return with_neighbour(numbered, "id", "at", ["save_seq"], "_next", block).select(
        "id", (F.col("_earlier") + 1).cast("long").alias("version"), *MEMBER_COLUMNS[1:], "saved_at",
        F.col("save_seq").alias("from_seq"), F.col("_next.save_seq").alias("until_seq"))


def _held_emails(rows: DataFrame, asking: DataFrame, block: Column) -> DataFrame:
    """The saves in ``asking`` whose email some row of the table held just before them (``save_seq``).

    A row holds its email from its own save until the next one of its id.  So the number of holders is a
    running total per email.
    """
    held = rows.select("email_norm", "at", F.lit(1).alias("holders"), F.lit(None).cast("long").alias("save_seq"))
    given_up = rows.filter("_next is not null").select("email_norm", F.col("_next.at").alias("at"), F.lit(-1).alias("holders"),
                                                       F.lit(None).cast("long").alias("save_seq"))
    asked = asking.select("email_norm", "at", F.lit(0).alias("holders"), "save_seq")
    total = with_sum_before(held.unionByName(given_up).unionByName(asked), "email_norm", "at", "holders", "_held", block)
    return total.filter("save_seq is not null and _held > 0").select("save_seq")


def events_behind_saves(store: DataFrame, saves: DataFrame, codes: Sequence[str] = GOAL_CODES, reuse: Keep = no_reuse,
                        blocks: int = BLOCKS) -> DataFrame:
    """The domain event behind each save, or the reason why no registration or onboarding can have made it.

    Returns ``save_seq, id, problem, event_type, email, goals, occurred_at``.
    """
    rows = reuse(_rows_in_order(store, saves).withColumn("email_norm", normalise_email(F.col("email"))))
    block = block_of("at", rows, blocks)
    compared = ["email_norm", "full_name", "registered_at", "status"]
    beside = reuse(with_neighbour(with_neighbour(rows, "id", "at", compared, "_before", block, following=False), "id", "at", ["at"], "_next", block))

    profile, new = has_profile(F.col("goals")), F.col("_before").isNull()
    fresh = (F.col("status") == "REGISTERED") & F.col("goals").isNull() & F.col("date_of_birth").isNull() & F.col("onboarded_at").isNull()
    same = (F.col("email_norm").eqNullSafe(F.col("_before.email_norm")) & F.col("registered_at").eqNullSafe(F.col("_before.registered_at"))
            & trim_name(F.col("full_name")).eqNullSafe(trim_name(F.col("_before.full_name"))))
    onboarded = (F.col("status") == "ONBOARDED") & profile & F.col("onboarded_at").isNotNull()
    own_problem = F.coalesce(
        stored_row_problem(utc_date(F.col("saved_at")), codes),
        F.when(new & ~F.coalesce(fresh, F.lit(False)), F.lit("NOT_NEW")),
        F.when(~new & ~same, F.lit("IDENTITY_CHANGED")),
        F.when(~new & F.col("_before.status").eqNullSafe("ONBOARDED"), F.lit("ALREADY_ONBOARDED")),
        F.when(~new & ~F.coalesce(onboarded, F.lit(False)), F.lit("NOT_ONBOARDED")))
    judged = reuse(beside.filter("save_seq is not null").withColumn("_problem", own_problem))
    taken = _held_emails(beside, judged.filter(new & F.col("_problem").isNull()), block).withColumn("_taken", F.lit("EMAIL_TAKEN"))
    j = judged.join(taken, "save_seq", "left").withColumn("problem", F.coalesce("_problem", "_taken"))
    sound = F.col("problem").isNull()
    return j.select(
        "save_seq", "id", "problem",
        F.when(sound, F.when(new, F.lit(MEMBER_REGISTERED)).otherwise(F.lit(MEMBER_ONBOARDED))).alias("event_type"),
        F.when(sound & new, F.col("email_norm")).alias("email"),
        F.when(sound & ~new, clean_goal_set(goal_tokens(F.col("goals")), codes)).alias("goals"),
        F.when(sound, F.when(new, F.col("registered_at")).otherwise(F.col("onboarded_at"))).alias("occurred_at"))


# ---------------------------------------------------------------------------
# What was wrong with the table on each day


def _shown(store: DataFrame, saves: DataFrame) -> DataFrame:
    """The rows that the table showed at the end of some day, with the days ``since`` (included) and ``until`` (not included).

    The save with the largest number counts among those saved so far.  Only the largest of each day can
    show, so a member has at most one row per day, however often it was saved.
    """
    day = utc_date(F.col("saved_at"))
    row = F.struct("save_seq", *MEMBER_COLUMNS[1:])
    daily = saves.groupBy("id", day.alias("since")).agg(F.max_by(row, "save_seq").alias("_row")).select("id", "since", "_row.*")
    stored = store.select(*MEMBER_COLUMNS, F.lit(None).cast("date").alias("since"), F.lit(None).cast("long").alias("save_seq"))
    by_day = Window.partitionBy("id").orderBy(F.col("since").asc_nulls_first())
    latest = F.max("save_seq").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    shown = stored.unionByName(daily).withColumn("_latest", latest).filter("_latest is null or save_seq > _latest")
    return shown.withColumn("until", F.lead("since").over(by_day)).drop("_latest", "save_seq")


def _shared(shown: DataFrame, key: Column, rule: str, start: Column) -> DataFrame:
    """Changes in the number of rows that share ``key`` with another row, per day."""
    rows = shown.select(key.alias("key"), "since", "until").filter("key is not null")
    steps = (rows.select("key", F.coalesce("since", start).alias("day"), F.lit(1).alias("step"))
             .unionByName(rows.filter("until is not null").select("key", F.col("until").alias("day"), F.lit(-1).alias("step")))
             .groupBy("key", "day").agg(F.sum("step").alias("step")))
    after = F.sum("step").over(Window.partitionBy("key").orderBy("day"))
    counted = lambda n: F.when(n > 1, n).otherwise(0)
    return (steps.withColumn("_after", after).withColumn("change", counted(F.col("_after")) - counted(F.col("_after") - F.col("step")))
            .groupBy("day").agg(F.sum("change").alias("change")).select("day", F.lit(rule).alias("rule"), "change"))


def daily_audit(store: DataFrame, saves: DataFrame, codes: Sequence[str] = GOAL_CODES, reuse: Keep = no_reuse) -> DataFrame:
    """The audit of the table as it stood at the end of each day with a save: ``day, rule, violations``.

    Each row adds to a rule's count on the day it appears and takes that away on the day it is
    replaced, so no day's table is ever built.
    """
    days = saves.select(utc_date(F.col("saved_at")).alias("day")).distinct()
    start = F.lit("0001-01-01").cast("date")  # before all days: stored rows are there from the start
    shown = reuse(_shown(store, saves))
    checks = row_rule_checks(F.lit(None).cast("date"), codes)
    checks["dob_past"] = has_profile(F.col("goals")) & F.col("date_of_birth").isNotNull()
    since = F.coalesce("since", start)
    faults = shown.select(since.alias("since"), "until", F.col("date_of_birth").alias("_dob"), F.explode(F.array_compact(F.array(
        *[F.when(F.coalesce(broken, F.lit(False)), F.lit(rule)) for rule, broken in checks.items()]))).alias("rule"))
    # A birth date is a fault until it has passed.
    faults = (faults.withColumn("until", F.when(F.col("rule") == "dob_past", F.least("until", F.date_add("_dob", 1))).otherwise(F.col("until")))
              .filter("until is null or until > since"))
    changes = (faults.select(F.col("since").alias("day"), "rule", F.lit(1).alias("change"))
               .unionByName(faults.filter("until is not null").select(F.col("until").alias("day"), "rule", F.lit(-1).alias("change")))
               .groupBy("day", "rule").agg(F.sum("change").alias("change"))
               .unionByName(_shared(shown, F.col("id"), "id_unique", start))
               .unionByName(_shared(shown, normalise_email(F.col("email")), "email_unique", start)))
    every = days.select("day", F.explode(F.array(*map(F.lit, AUDIT_RULES))).alias("rule"), F.lit(True).alias("wanted"))
    # From here on there is one row per day and rule.
    running = F.sum("change").over(Window.partitionBy("rule").orderBy("day"))
    total = (every.withColumn("change", F.lit(0)).unionByName(changes.withColumn("wanted", F.lit(False)))
             .groupBy("day", "rule").agg(F.max("wanted").alias("wanted"), F.sum("change").alias("change")).withColumn("violations", running))
    return total.filter("wanted").select("day", "rule", F.col("violations").cast("long").alias("violations"))
