"""Registration, onboarding and the replay of the command log.

Serial semantics without a loop: member state only moves forward and members
are never deleted, so registration never depends on onboarding.  All
registrations are resolved first (the earliest valid sign-up per normalised
email wins, unless the email is stored), then all onboardings (the earliest
valid request per member that arrives after the member exists wins, unless
the member is stored as onboarded).  Every command is judged exactly as a
one-at-a-time service judging them in ``seq`` order would.

Shuffle plan: winners are found with a grouped ``min`` (partial aggregation,
so a hot email or member costs one row per map task), and joined back to the
commands on ``seq``, a key with no skew.  The only join on a member id is the
lookup of targets, whose build side has one row per id; adaptive execution
splits a skewed probe side.

The ledger has one row per command with everything the outputs need, so the
three outputs (outcomes, events, member table) derive from it with
projections and one join with the stored table.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.functions.members import (
    EMAIL_MAX_CHARS, canonical_member_id, clean_goal_set, dob_not_past, email_error, goals_unknown,
    member_id_for_seq, name_error, normalise_email, trim_name, utc_date,
)
from memberflow.functions.messages import outcome_status, rejection_detail
from memberflow.operators.sequences import with_neighbour
from memberflow.plans.reuse import no_reuse
from memberflow.schemas import GOAL_CODES, MEMBER_COLUMNS, MEMBER_ONBOARDED, MEMBER_REGISTERED
from memberflow.sources.tables import with_null_safe_key



def null_of(type_name: str) -> Column:
    """A typed null literal."""
    return F.lit(None).cast(type_name)


#: Columns of a command ledger (one row per command).
LEDGER_COLUMNS = ["seq", "command", "member_id", "error_code", "status", "detail", "ts", "email_norm",
                  "name_trim", "goals", "date_of_birth"]


@dataclass
class Result:
    """The three outputs of applying commands to a member table."""

    members: DataFrame
    outcomes: DataFrame
    events: DataFrame


# ---------------------------------------------------------------------------
# Registration


def register_field_error(email: Column, full_name: Column) -> Column:
    """First failing check that needs no other row, in the fixed order.

    EMAIL_BLANK, EMAIL_INVALID, NAME_BLANK, NAME_TOO_LONG, EMAIL_TOO_LONG.
    """
    too_long = F.when(F.length(normalise_email(email)) > EMAIL_MAX_CHARS, F.lit("EMAIL_TOO_LONG"))
    return F.coalesce(email_error(email), name_error(full_name), too_long)


def check_signups(signups: DataFrame, pre_error: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Normalise sign-ups and attach their first field error.

    ``pre_error`` is an earlier failure (for example a malformed request
    body) that takes precedence over the field checks.  The columns in
    ``keep`` go through this and the following steps unchanged.
    """
    field_error = register_field_error(F.col("email"), F.col("full_name"))
    if pre_error is not None:
        field_error = F.coalesce(pre_error, field_error)
    return signups.select(
        "seq", "ts",
        normalise_email(F.col("email")).alias("email_norm"),
        trim_name(F.col("full_name")).alias("name_trim"),
        field_error.alias("field_error"), *keep,
    )


def stored_member_keys(store: DataFrame) -> DataFrame:
    """Every stored row as a member: its id, normalised email and onboarded flag."""
    return store.select(
        "id",
        normalise_email(F.col("email")).alias("email_norm"),
        (F.col("status") == "ONBOARDED").alias("stored_onboarded"),
    )


def first_valid_per_email(checked: DataFrame) -> DataFrame:
    """Per normalised email, the earliest sign-up passing the field checks.

    Invalid requests are removed before ranking.  A grouped ``min(seq)`` is a
    hash aggregate with map-side partial aggregation, so an email repeated
    millions of times never gathers in one task.  Returns ``email_norm, seq,
    valid_requests``.
    """
    valid = checked.filter(F.col("field_error").isNull())
    return (valid.groupBy("email_norm")
            .agg(F.min("seq").alias("seq"), F.count("*").alias("valid_requests")))


def accepted_registrations(checked: DataFrame, taken_emails: DataFrame, namespace: str = "member:") -> DataFrame:
    """The sign-ups that create members: first valid per email not already taken.

    Returns ``seq, email_norm, member_id``; the id is derived from ``seq``
    within ``namespace``.
    """
    firsts = first_valid_per_email(checked)
    winners = firsts.join(taken_emails.select("email_norm"), "email_norm", "left_anti")
    return winners.select("seq", "email_norm", member_id_for_seq(F.col("seq"), namespace).alias("member_id"))


def judge_registrations(checked: DataFrame, accepted: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Outcome per sign-up: its field error, EMAIL_TAKEN, or accepted."""
    flags = accepted.select("seq", F.col("member_id").alias("_new_id"))
    judged = checked.join(flags, "seq", "left")
    error_code = F.coalesce(F.col("field_error"), F.when(F.col("_new_id").isNull(), F.lit("EMAIL_TAKEN")))
    return judged.select(
        "seq", "ts", "email_norm", "name_trim",
        F.when(error_code.isNull(), F.col("_new_id")).alias("member_id"),
        error_code.alias("error_code"), *keep,
    )


def register_ledger(judged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Ledger rows of judged sign-ups."""
    return judged.select(
        "seq", F.lit("register").alias("command"), "member_id", "error_code",
        outcome_status(F.col("error_code"), 201).alias("status"),
        rejection_detail(F.col("error_code"), email_norm=F.col("email_norm")).alias("detail"),
        "ts", "email_norm", "name_trim", null_of("array<string>").alias("goals"), null_of("date").alias("date_of_birth"),
        *keep,
    )


# ---------------------------------------------------------------------------
# Onboarding


def check_onboardings(onboards: DataFrame, codes: Sequence[str] = GOAL_CODES) -> DataFrame:
    """Attach the stateless checks of onboarding requests.

    ``pre_error`` (GOAL_UNKNOWN) is checked before the id; ``post_error``
    (GOALS_EMPTY, DOB_NOT_PAST) after the member lookup.
    """
    goals = F.col("goals")
    post = (F.when(goals.isNull() | (F.size(goals) == 0), F.lit("GOALS_EMPTY"))
            .when(dob_not_past(F.col("date_of_birth"), utc_date(F.col("ts"))), F.lit("DOB_NOT_PAST")))
    return onboards.select(
        "seq", "ts",
        F.col("member_id").alias("member_id_raw"),
        canonical_member_id(F.col("member_id")).alias("member_id_canon"),
        F.when(goals_unknown(goals, codes), F.lit("GOAL_UNKNOWN")).alias("pre_error"),
        post.alias("post_error"),
        clean_goal_set(goals, codes).alias("goals_clean"),
        "date_of_birth",
    )


def member_targets(stored_keys: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Members an onboarding can target: stored ones, and new ones with the seq that created them.

    One row per id.  ``registered_seq`` is null for a stored member.
    """
    stored = stored_keys.select("id", null_of("bigint").alias("registered_seq"), "stored_onboarded")
    if accepted is None:
        return stored
    new = accepted.select(F.col("member_id").alias("id"), F.col("seq").alias("registered_seq"),
                          F.lit(False).alias("stored_onboarded"))
    return stored.unionByName(new)


def resolve_targets(checked: DataFrame, targets: DataFrame) -> DataFrame:
    """Attach the member that existed when each request arrived.

    A stored member always qualifies; a new member only if its sign-up has a
    smaller seq.  Adds ``found_as`` ('stored', 'registered' or null),
    ``registered_seq`` and ``stored_onboarded``.
    """
    keyed = with_null_safe_key(checked, "member_id_canon", "_target_key")
    t = targets.withColumnRenamed("id", "_target_key")
    joined = keyed.join(t, "_target_key", "left").drop("_target_key")
    exists = F.col("stored_onboarded").isNotNull()
    found_as = (F.when(exists & F.col("registered_seq").isNull(), F.lit("stored"))
                .when(exists & (F.col("registered_seq") < F.col("seq")), F.lit("registered")))
    return (joined.withColumn("found_as", found_as)
            .withColumn("registered_seq", F.when(found_as == "registered", F.col("registered_seq")))
            .withColumn("stored_onboarded", F.coalesce(F.col("stored_onboarded"), F.lit(False))))


def onboarding_pre_winner_error(resolved: DataFrame) -> Column:
    """First failure before the once-only rule, in the fixed order."""
    return F.coalesce(
        F.col("pre_error"),
        F.when(F.col("member_id_canon").isNull(), F.lit("ID_INVALID")),
        F.when(F.col("found_as").isNull(), F.lit("MEMBER_NOT_FOUND")),
        F.col("post_error"),
    )


def first_valid_per_member(resolved: DataFrame) -> DataFrame:
    """Per member, the earliest request passing every check but the once-only rule.

    Returns ``member_id_canon, seq, valid_requests, stored_onboarded``; a
    hash aggregate with partial aggregation keeps a hot member cheap.
    """
    valid = resolved.filter(onboarding_pre_winner_error(resolved).isNull())
    return (valid.groupBy("member_id_canon")
            .agg(F.min("seq").alias("seq"), F.count("*").alias("valid_requests"),
                 F.max("stored_onboarded").alias("stored_onboarded")))


def accepted_onboardings(resolved: DataFrame) -> DataFrame:
    """Onboardings that change a member: first valid per member not stored as onboarded (``seq``)."""
    return first_valid_per_member(resolved).filter(~F.col("stored_onboarded")).select("seq")


def judge_onboardings(resolved: DataFrame, accepted: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Outcome per onboarding request: first failure, ALREADY_ONBOARDED, or accepted."""
    flags = accepted.select("seq", F.lit(True).alias("accepted"))
    judged = resolved.join(flags, "seq", "left")
    error_code = F.coalesce(onboarding_pre_winner_error(judged),
                            F.when(F.col("accepted").isNull(), F.lit("ALREADY_ONBOARDED")))
    return judged.select(
        "seq", "ts", "member_id_raw", F.col("member_id_canon").alias("member_id"), error_code.alias("error_code"),
        F.when(error_code.isNull(), F.col("goals_clean")).alias("goals"),
        F.when(error_code.isNull(), F.col("date_of_birth")).alias("date_of_birth"), *keep,
    )


def onboard_ledger(judged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Ledger rows of judged onboarding requests."""
    return judged.select(
        "seq", F.lit("onboard").alias("command"), "member_id", "error_code",
        outcome_status(F.col("error_code"), 200).alias("status"),
        rejection_detail(F.col("error_code"), raw_member_id=F.col("member_id_raw"),
                         member_id=F.col("member_id")).alias("detail"),
        "ts", null_of("string").alias("email_norm"), null_of("string").alias("name_trim"), "goals", "date_of_birth",
        *keep,
    )


# ---------------------------------------------------------------------------
# Whole batches


def register_batch(signups: DataFrame, store: DataFrame) -> DataFrame:
    """Judge distinct sign-ups against the stored members and each other."""
    checked = check_signups(signups)
    accepted = accepted_registrations(checked, stored_member_keys(store))
    return judge_registrations(checked, accepted)


def onboard_batch(onboards: DataFrame, store: DataFrame, codes: Sequence[str] = GOAL_CODES) -> DataFrame:
    """Judge distinct onboarding requests against the stored members only."""
    checked = check_onboardings(onboards, codes)
    resolved = resolve_targets(checked, member_targets(stored_member_keys(store)))
    return judge_onboardings(resolved, accepted_onboardings(resolved))


def replay_ledger(signups: DataFrame, onboards: DataFrame, store: DataFrame,
                  codes: Sequence[str] = GOAL_CODES, reuse: Callable[[DataFrame], DataFrame] = no_reuse) -> DataFrame:
    """The command ledger of replaying sign-ups and onboardings in seq order.

    Inputs must already be distinct by ``seq``.
    """
    return ledger_from_keys(signups, onboards, stored_member_keys(store), codes, reuse=reuse)


def ledger_from_keys(signups: DataFrame, onboards: DataFrame, keys: DataFrame,
                     codes: Sequence[str] = GOAL_CODES, namespace: str = "member:",
                     reuse: Callable[[DataFrame], DataFrame] = no_reuse) -> DataFrame:
    """The command ledger against members given as keys (``id, email_norm, stored_onboarded``).

    ``keys`` is the member state before the first command: the stored table,
    or the state a previous batch left.  ``reuse`` is applied to the
    intermediates read by more than one branch (see
    :class:`memberflow.plans.reuse.Reuse`).
    """
    checked_reg = reuse(check_signups(signups))
    accepted_reg = reuse(accepted_registrations(checked_reg, keys, namespace))
    reg = register_ledger(judge_registrations(checked_reg, accepted_reg))

    checked_onb = check_onboardings(onboards, codes)
    resolved = reuse(resolve_targets(checked_onb, member_targets(keys, accepted_reg)))
    onb = onboard_ledger(judge_onboardings(resolved, accepted_onboardings(resolved)))
    return reg.unionByName(onb)


def outcomes_from_ledger(ledger: DataFrame) -> DataFrame:
    return ledger.select("seq", "command", "member_id", "error_code", "status", "detail")


def events_from_ledger(ledger: DataFrame) -> DataFrame:
    """Exactly one event per accepted registration or onboarding."""
    accepted = ledger.filter(F.col("error_code").isNull() & F.col("command").isin("register", "onboard"))
    registered = F.col("command") == "register"
    return accepted.select(
        "seq",
        F.when(registered, F.lit(MEMBER_REGISTERED)).otherwise(F.lit(MEMBER_ONBOARDED)).alias("event_type"),
        "member_id",
        F.when(registered, F.col("email_norm")).alias("email"),
        F.when(~registered, F.col("goals")).alias("goals"),
        F.col("ts").alias("occurred_at"),
    )


def new_members_from_ledger(ledger: DataFrame) -> DataFrame:
    """Flat rows of the members created by accepted sign-ups."""
    return (ledger.filter((F.col("command") == "register") & F.col("error_code").isNull())
            .select(F.col("member_id").alias("id"), F.col("email_norm").alias("email"),
                    F.col("name_trim").alias("full_name"), F.lit("REGISTERED").alias("status"),
                    null_of("string").alias("goals"), null_of("date").alias("date_of_birth"), F.col("ts").alias("registered_at"),
                    null_of("timestamp").alias("onboarded_at")))


def apply_onboardings(members: DataFrame, onboarded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Set the profile of onboarded members in a flat member table.

    ``onboarded`` has one row per member: ``member_id, ts, goals,
    date_of_birth``.  Untouched rows come back exactly as they were, and
    so do the further columns in ``keep``.
    """
    o = onboarded.select(F.col("member_id").alias("id"), F.col("ts").alias("_onb_ts"),
                         F.col("goals").alias("_onb_goals"), F.col("date_of_birth").alias("_onb_dob"),
                         F.lit(True).alias("_onb"))
    j = members.join(o, "id", "left")
    hit = F.col("_onb").isNotNull()
    return j.select(
        "id",
        F.when(hit, normalise_email(F.col("email"))).otherwise(F.col("email")).alias("email"),
        F.when(hit, trim_name(F.col("full_name"))).otherwise(F.col("full_name")).alias("full_name"),
        F.when(hit, F.lit("ONBOARDED")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.array_join(F.col("_onb_goals"), ",")).otherwise(F.col("goals")).alias("goals"),
        F.when(hit, F.col("_onb_dob")).otherwise(F.col("date_of_birth")).alias("date_of_birth"),
        "registered_at",
        F.when(hit, F.col("_onb_ts")).otherwise(F.col("onboarded_at")).alias("onboarded_at"), *keep,
    )


def members_from_ledger(store: DataFrame, ledger: DataFrame) -> DataFrame:
    """The flat member table after the ledger: stored rows, onboardings applied, new members added."""
    base = store.select(*MEMBER_COLUMNS).unionByName(new_members_from_ledger(ledger))
    onboarded = (ledger.filter((F.col("command") == "onboard") & F.col("error_code").isNull())
                 .select("member_id", "ts", "goals", "date_of_birth"))
    return apply_onboardings(base, onboarded)


def result_from_ledger(store: DataFrame, ledger: DataFrame) -> Result:
    return Result(members=members_from_ledger(store, ledger), outcomes=outcomes_from_ledger(ledger),
                  events=events_from_ledger(ledger))


def replay_commands(signups: DataFrame, onboards: DataFrame, store: DataFrame,
                    codes: Sequence[str] = GOAL_CODES) -> Result:
    """Apply every sign-up and onboarding in seq order to the stored members (lazy)."""
    return result_from_ledger(store, replay_ledger(signups, onboards, store, codes))


def retry_intervals(judged: DataFrame, block: Column) -> DataFrame:
    """For each refused sign-up, the next one with the same email, and the time until then.

    ``judged`` is a batch of judged sign-ups.  Blank emails are left out, since nothing ties them
    together.  Returns ``seq, email_norm, error_code, retry_seq, wait_micros``.
    """
    named = judged.filter(~F.col("error_code").eqNullSafe("EMAIL_BLANK")).select("seq", "ts", "email_norm", "error_code")
    refused = with_neighbour(named, "email_norm", "seq", ["seq", "ts"], "_retry", block).filter("error_code is not null")
    return refused.select("seq", "email_norm", "error_code", F.col("_retry.seq").alias("retry_seq"),
                          (F.unix_micros("_retry.ts") - F.unix_micros("ts")).alias("wait_micros"))
