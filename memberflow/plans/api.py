"""Serve a raw API request log in seq order, as the member service would.

Registers, onboardings and gets are judged with the same set-based stages as
the command replay: a register sees stored emails and earlier accepted
registers, an onboarding and a get see stored members and members registered
by earlier requests of the log.  The ledger uses the replay's layout, so the
member table and the event log derive from it in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.functions.members import canonical_member_id, clean_goal_set, dob_not_past, utc_date
from memberflow.functions.messages import outcome_status, rejection_detail, utc_instant_text
from memberflow.plans import replay as R
from memberflow.plans.reuse import no_reuse
from memberflow.schemas import GOAL_CODES
from memberflow.sources.requests import onboarding_body_fields, routed, signup_body_fields, with_parsed_body
from memberflow.sources.store import goal_tokens, has_profile
from memberflow.functions.members import normalise_email, trim_name

#: Status of a request to a route the API does not have.
UNKNOWN_ROUTE_STATUS = 404


def api_ledger(requests: DataFrame, store: DataFrame, codes: Sequence[str] = GOAL_CODES,
               reuse: Callable[[DataFrame], DataFrame] = no_reuse) -> DataFrame:
    """Judge every request of a distinct-by-seq API log against a stored member table.

    Returns the replay ledger columns; get and unknown-route rows carry
    command 'get' / 'unknown'.
    """
    return api_ledger_from_keys(requests, R.stored_member_keys(store), codes, reuse)


def api_registrations(parsed: DataFrame) -> DataFrame:
    """Checked sign-ups of a routed and parsed API log."""
    email, name, body_error = signup_body_fields(F.col("_v"), F.col("_numbers"))
    regs = parsed.filter(F.col("route") == "register").select(
        "seq", "ts", email.alias("email"), name.alias("full_name"), body_error.alias("_body_error"))
    return R.check_signups(regs, pre_error=F.col("_body_error"))


def api_lookups(parsed: DataFrame, codes: Sequence[str] = GOAL_CODES) -> DataFrame:
    """Onboardings and gets of a routed and parsed API log, with their checks that need no member."""
    goals, dob, error = onboarding_body_fields(F.col("_v"), codes)
    onboard = F.col("route") == "onboard"
    late_dob = dob_not_past(dob, utc_date(F.col("ts")))
    return parsed.filter(F.col("route").isin("onboard", "get")).select(
        "seq", "ts", "route", F.col("raw_member_id").alias("member_id_raw"),
        canonical_member_id(F.col("raw_member_id")).alias("member_id_canon"),
        F.when(onboard, error).alias("pre_error"), F.when(onboard & late_dob, F.lit("DOB_NOT_PAST")).alias("post_error"),
        F.when(onboard, goals).alias("goals_clean"), F.when(onboard, dob).alias("date_of_birth"))


def get_error() -> Column:
    """Why a get has no answer, once its member has been looked up."""
    return (F.when(F.col("member_id_canon").isNull(), F.lit("ID_INVALID"))
            .when(F.col("found_as").isNull(), F.lit("MEMBER_NOT_FOUND")))


def get_ledger(resolved: DataFrame, keep: Sequence[str] = (), error: Column | None = None) -> DataFrame:
    """Ledger rows of gets whose member has been looked up; ``error`` if they are judged already."""
    error = get_error() if error is None else error
    return resolved.select(
        "seq", F.lit("get").alias("command"), F.col("member_id_canon").alias("member_id"),
        error.alias("error_code"), outcome_status(error, 200).alias("status"),
        rejection_detail(error, raw_member_id=F.col("member_id_canon"), member_id=F.col("member_id_canon")).alias("detail"),
        "ts", R.null_of("string").alias("email_norm"), R.null_of("string").alias("name_trim"),
        R.null_of("array<string>").alias("goals"), R.null_of("date").alias("date_of_birth"), *keep)


def api_ledger_from_keys(requests: DataFrame, keys: DataFrame, codes: Sequence[str] = GOAL_CODES,
                         reuse: Callable[[DataFrame], DataFrame] = no_reuse) -> DataFrame:
    """Judge every request of a distinct-by-seq API log against member keys.

    The log is routed and its bodies parsed once; the four routes are
    branches of that one projection (``reuse`` keeps it for them).
    """
    r = reuse(with_parsed_body(routed(requests)))

    checked_reg = reuse(api_registrations(r))
    accepted_reg = reuse(R.accepted_registrations(checked_reg, keys))
    reg = R.register_ledger(R.judge_registrations(checked_reg, accepted_reg))

    # Onboardings and gets look members up the same way: one join with the targets for both.
    resolved_all = reuse(R.resolve_targets(api_lookups(r, codes), R.member_targets(keys, accepted_reg)))
    resolved = resolved_all.filter(F.col("route") == "onboard").drop("route")
    onb = R.onboard_ledger(R.judge_onboardings(resolved, R.accepted_onboardings(resolved)))

    get = get_ledger(resolved_all.filter(F.col("route") == "get"))
    unknown = r.filter(F.col("route") == "unknown").select(
        "seq", F.lit("unknown").alias("command"), R.null_of("string").alias("member_id"),
        F.lit("ROUTE_UNKNOWN").alias("error_code"), F.lit(UNKNOWN_ROUTE_STATUS).alias("status"),
        F.concat(F.lit("No route for "), F.col("method"), F.lit(" "), F.col("path")).alias("detail"),
        "ts", R.null_of("string").alias("email_norm"), R.null_of("string").alias("name_trim"),
        R.null_of("array<string>").alias("goals"), R.null_of("date").alias("date_of_birth"))
    return reg.unionByName(onb).unionByName(get).unionByName(unknown)


def member_states(store: DataFrame, ledger: DataFrame, codes: Sequence[str] = GOAL_CODES) -> DataFrame:
    """Per member: the view fields before onboarding and the accepted onboarding, if any.

    One row per id, so joining requests to it never multiplies them.
    """
    profile = has_profile(F.col("goals"))
    stored = store.select(
        "id", normalise_email(F.col("email")).alias("email"), trim_name(F.col("full_name")).alias("full_name"),
        "status",
        F.when(profile, clean_goal_set(goal_tokens(F.col("goals")), codes))
        .otherwise(F.array().cast("array<string>")).alias("goals"),
        F.when(profile, F.col("date_of_birth")).alias("date_of_birth"), "registered_at", "onboarded_at")
    new = (ledger.filter((F.col("command") == "register") & F.col("error_code").isNull())
           .select(F.col("member_id").alias("id"), F.col("email_norm").alias("email"),
                   F.col("name_trim").alias("full_name"), F.lit("REGISTERED").alias("status"),
                   F.array().cast("array<string>").alias("goals"), R.null_of("date").alias("date_of_birth"),
                   F.col("ts").alias("registered_at"), R.null_of("timestamp").alias("onboarded_at")))
    onboarded = (ledger.filter((F.col("command") == "onboard") & F.col("error_code").isNull())
                 .select(F.col("member_id").alias("id"), F.col("seq").alias("onb_seq"), F.col("ts").alias("onb_ts"),
                         F.col("goals").alias("onb_goals"), F.col("date_of_birth").alias("onb_dob")))
    return stored.unionByName(new).join(onboarded, "id", "left")


def member_response() -> Column:
    """JSON of a member as of the request's ``seq`` (columns of :func:`member_states` joined in)."""
    onboarded = F.col("onb_seq").isNotNull() & (F.col("onb_seq") <= F.col("seq"))
    doc = F.struct(
        F.col("member_id").alias("id"), F.col("email"), F.col("full_name").alias("fullName"),
        F.when(onboarded, F.lit("ONBOARDED")).otherwise(F.col("member_status")).alias("status"),
        F.when(onboarded, F.col("onb_goals")).otherwise(F.col("goals")).alias("goals"),
        F.date_format(F.when(onboarded, F.col("onb_dob")).otherwise(F.col("date_of_birth")),
                      "yyyy-MM-dd").alias("dateOfBirth"),
        utc_instant_text(F.col("registered_at")).alias("registeredAt"),
        utc_instant_text(F.when(onboarded, F.col("onb_ts")).otherwise(F.col("onboarded_at"))).alias("onboardedAt"))
    return F.to_json(doc, {"ignoreNullFields": "false"})


def api_responses(ledger: DataFrame, store: DataFrame, codes: Sequence[str] = GOAL_CODES) -> DataFrame:
    """One row per request: ``seq, route, member_id, error_code, status, response``.

    Successful onboardings and gets answer with the member as it stood at
    that request; only those rows are joined to the member states.
    """
    base = ledger.select("seq", F.col("command").alias("route"), "member_id", "error_code", "status", "detail")
    needs_member = F.col("error_code").isNull() & F.col("route").isin("onboard", "get")
    states = (member_states(store, ledger, codes).withColumnRenamed("id", "member_id")
              .withColumnRenamed("status", "member_status"))
    with_member = (base.filter(needs_member).join(states, "member_id", "left")
                   .select("seq", "route", "member_id", "error_code", "status", member_response().alias("response")))
    problem = F.to_json(F.struct(F.col("status"), F.col("error_code").alias("error"), F.col("detail")))
    registered = F.to_json(F.struct(F.col("member_id").alias("id")))
    others = base.filter(~needs_member).select(
        "seq", "route", "member_id", "error_code", "status",
        F.when(F.col("error_code").isNull(), registered).otherwise(problem).alias("response"))
    return with_member.unionByName(others)


def gets_after_onboarding(ledger: DataFrame) -> DataFrame:
    """Answered gets of members whom an earlier request of the same log onboarded, with what they must show."""
    accepted = ledger.filter(F.col("error_code").isNull())
    onboarded = accepted.filter(F.col("command") == "onboard").select(
        "member_id", F.col("seq").alias("onboarding_seq"), F.lit("ONBOARDED").alias("member_status"), "goals", "date_of_birth",
        F.col("ts").alias("onboarded_at"))
    gets = accepted.filter(F.col("command") == "get").select("seq", "member_id")
    return (gets.join(onboarded, "member_id").filter(F.col("onboarding_seq") < F.col("seq"))
            .select("seq", "member_id", "onboarding_seq", "member_status", "goals", "date_of_birth", "onboarded_at"))
