"""Agent intents: register, then onboard the new member, without rollback.

Each intent message is parsed; a complete one is registered with the same
checks as any sign-up (unique normalised email against stored members and
earlier accepted intents), then the new member is onboarded with the
intent's goals and birth date.  A failed onboarding leaves the member
REGISTERED, so a corrected retry of the same person gets EMAIL_TAKEN.

The onboarding step needs no shuffle: a member registered by an intent can
only be onboarded by that intent, so it is a projection over the accepted
registrations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.functions.members import clean_goal_set, dob_not_past, goals_unknown, utc_date
from memberflow.functions.messages import rejection_detail, rejection_status, welcome_line
from memberflow.plans import replay as R
from memberflow.plans.reuse import no_reuse
from memberflow.schemas import GOAL_CODES
from memberflow.sources import json_fields as J
from memberflow.sources.intents import parse_intent_messages


def intent_onboarding_error(goals: Column, dob_text: Column, ts: Column,
                            codes: Sequence[str] = GOAL_CODES) -> Column:
    """GOAL_UNKNOWN, BODY_MALFORMED (birth date not yyyy-MM-dd) or DOB_NOT_PAST."""
    dob_given = dob_text.isNotNull() & (dob_text != "")
    dob = J.iso_date(dob_text)
    return (F.when(goals_unknown(goals, codes), F.lit("GOAL_UNKNOWN"))
            .when(dob_given & dob.isNull(), F.lit("BODY_MALFORMED"))
            .when(dob_not_past(dob, utc_date(ts)), F.lit("DOB_NOT_PAST")))


def intent_tasks(messages: DataFrame, store: DataFrame, codes: Sequence[str] = GOAL_CODES,
                 namespace: str = "member:", reuse: Callable[[DataFrame], DataFrame] = no_reuse) -> DataFrame:
    """One row per distinct intent message with the task's result, against a stored member table.

    Columns: ``seq, ts, state, member_id, member_status, error_code,
    email_norm, name_trim, goals, date_of_birth, missing_info, body,
    register_error``; ``goals`` and ``date_of_birth`` are set only when the
    member was onboarded.
    """
    return intent_tasks_from_keys(messages, R.stored_member_keys(store), codes, namespace, reuse)


def intent_tasks_from_keys(messages: DataFrame, keys: DataFrame, codes: Sequence[str] = GOAL_CODES,
                           namespace: str = "member:",
                           reuse: Callable[[DataFrame], DataFrame] = no_reuse) -> DataFrame:
    """Intent tasks judged against member keys (``id, email_norm, stored_onboarded``)."""
    parsed = reuse(parse_intent_messages(messages))
    checked = reuse(R.check_signups(parsed.select("seq", "ts", "email", "full_name", "error_code"),
                                    pre_error=F.col("error_code")))
    accepted = R.accepted_registrations(checked, keys, namespace)
    registered = R.judge_registrations(checked, accepted)
    j = registered.select("seq", "member_id", F.col("error_code").alias("register_error"),
                          "email_norm", "name_trim").join(parsed, "seq")
    onboard_error = F.when(F.col("register_error").isNull(),
                           intent_onboarding_error(F.col("goals"), F.col("date_of_birth"), F.col("ts"), codes))
    error = F.coalesce(F.col("register_error"), onboard_error)
    completed = error.isNull()
    dob = J.iso_date(F.col("date_of_birth"))
    return j.select(
        "seq", "ts",
        F.when(completed, F.lit("completed")).otherwise(F.lit("failed")).alias("state"),
        "member_id",
        F.when(completed, F.lit("ONBOARDED")).when(F.col("member_id").isNotNull(), F.lit("REGISTERED"))
        .alias("member_status"),
        error.alias("error_code"),
        "email_norm", "name_trim",
        F.when(completed, clean_goal_set(F.col("goals"), codes)).alias("goals"),
        F.when(completed, dob).alias("date_of_birth"),
        "missing_info", "body", "register_error",
    )


def intent_ledger(tasks: DataFrame) -> DataFrame:
    """Replay-ledger rows of intent tasks: a register and, when reached, an onboard per intent."""
    reg = tasks.select(
        "seq", F.lit("register").alias("command"), "member_id", F.col("register_error").alias("error_code"),
        R.null_of("int").alias("status"), R.null_of("string").alias("detail"), "ts", "email_norm", "name_trim",
        R.null_of("array<string>").alias("goals"), R.null_of("date").alias("date_of_birth"))
    onb = tasks.filter(F.col("member_id").isNotNull()).select(
        "seq", F.lit("onboard").alias("command"), "member_id", "error_code", R.null_of("int").alias("status"),
        R.null_of("string").alias("detail"), "ts", R.null_of("string").alias("email_norm"),
        R.null_of("string").alias("name_trim"), "goals", "date_of_birth")
    return reg.unionByName(onb)


def python_repr(text: Column) -> Column:
    """Quote text the way Python's ``repr`` quotes a string (common escapes only)."""
    escaped = F.regexp_replace(text, r"\\", r"\\\\")
    escaped = F.regexp_replace(F.regexp_replace(F.regexp_replace(escaped, "\n", r"\\n"), "\r", r"\\r"), "\t", r"\\t")
    use_double = F.instr(text, "'") > 0
    use_double = use_double & (F.instr(text, '"') == 0)
    single = F.concat(F.lit("'"), F.regexp_replace(escaped, "'", r"\\'"), F.lit("'"))
    double = F.concat(F.lit('"'), escaped, F.lit('"'))
    return F.when(use_double, double).otherwise(single)


def task_messages(tasks: DataFrame) -> DataFrame:
    """The final message of each agent task."""
    code = F.col("error_code")
    status = rejection_status(code)
    detail = rejection_detail(code, email_norm=F.col("email_norm"), raw_member_id=F.col("member_id"),
                              member_id=F.col("member_id"))
    message = (F.when(F.col("state") == "completed",
                      welcome_line(F.col("name_trim"), F.col("member_id"), F.lit("ONBOARDED"), F.col("goals")))
               .when(code == "INTENT_MALFORMED",
                     F.concat(F.lit("Expected a JSON onboarding intent, got: "), python_repr(F.col("body"))))
               .when(code == "INTENT_INCOMPLETE",
                     F.concat(F.lit("Onboarding intent is missing required field(s): "),
                              F.array_join(F.col("missing_info"), ", ")))
               .otherwise(F.concat(F.lit("Membership API rejected the request ("), status.cast("string"),
                                   F.lit("): "), detail)))
    return tasks.select("seq", "state", message.alias("message"))


def stranded_members(tasks: DataFrame) -> DataFrame:
    """Intents that registered a member but failed at onboarding, with later EMAIL_TAKEN retries.

    The stranded intent is the first valid intent for its email, and
    EMAIL_TAKEN is only given to valid intents, so every EMAIL_TAKEN intent
    with that email comes later: retries are a grouped count per email
    (partially aggregated, so a hot email is one row per map task), joined to
    the stranded intents by email, one row per email on each side.
    """
    stranded = tasks.filter((F.col("state") == "failed") & F.col("member_id").isNotNull())
    retries = (tasks.filter(F.col("error_code") == "EMAIL_TAKEN")
               .groupBy("email_norm").agg(F.count("*").alias("retries")))
    return (stranded.join(retries, "email_norm", "left")
            .select("seq", "member_id", "error_code",
                    F.coalesce(F.col("retries"), F.lit(0)).cast("bigint").alias("retries")))
