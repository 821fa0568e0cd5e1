"""All channels of the member service on one member table.

Sign-ups, onboardings, API requests and agent intents change the same members, in the order of
``seq``.  They are judged together in two set-based steps, as in the command replay.

1. Every registration, from whichever channel, competes for its email: the first valid one wins.
   Nothing that happens at onboarding can change that.
2. Every onboarding and every get looks up its member among the stored and the newly registered ones.
   An intent onboards the member that it registers before any other request can name that member.
   So a member registered by a completed intent counts as onboarded from the start, and one whose intent
   failed at onboarding is open to later requests from any channel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberflow.functions.members import clean_goal_set, normalise_email, utc_date
from memberflow.plans import api
from memberflow.plans import replay as R
from memberflow.plans.intents import intent_onboarding_error
from memberflow.plans.reuse import no_reuse
from memberflow.schemas import GOAL_CODES, MEMBER_ONBOARDED, MEMBER_REGISTERED
from memberflow.sources import json_fields as J
from memberflow.sources.intents import parse_intent_messages
from memberflow.sources.requests import routed, with_parsed_body
from memberflow.sources.tables import distinct_commands, read_table

SIGNUPS, ONBOARDS, API, INTENTS = "signup_requests", "onboarding_requests", "api_requests", "intent_messages"

#: What an intent asks of the onboarding that follows its registration; null for other channels.
NEXT_STEP = {"next_error": "string", "next_goals": "array<string>", "next_date_of_birth": "date"}
REGISTRATION_KEEPS = ("source", *NEXT_STEP)
#: Codes of request bodies and messages that cannot be read as a command.
UNREADABLE = ("BODY_MALFORMED", "FIELD_REQUIRED", "INTENT_MALFORMED", "INTENT_INCOMPLETE")


class ReusedMemberId(ValueError):
    """A new member would get the id of a stored one: a ``seq`` was used twice in the life of the store."""


@dataclass
class Requests:
    """The requests of all channels."""

    signups: DataFrame
    onboards: DataFrame
    api: DataFrame
    messages: DataFrame

    def each(self, change: Callable[[DataFrame], DataFrame]) -> "Requests":
        return Requests(*(change(getattr(self, f.name)) for f in fields(self)))

    def seqs(self) -> DataFrame:
        first, *others = (getattr(self, f.name).select("seq") for f in fields(self))
        for other in others:
            first = first.unionByName(other)
        return first


def read_requests(spark: SparkSession, tables_dir: str) -> Requests:
    """The four request tables as delivered, copies included."""
    return Requests(*(read_table(spark, tables_dir, name) for name in (SIGNUPS, ONBOARDS, API, INTENTS)))


def _from(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn("source", F.lit(source))


def _registrations(signups: DataFrame, parsed_api: DataFrame, messages: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Every request to register a member, checked."""
    others = (_from(R.check_signups(signups), SIGNUPS).unionByName(_from(api.api_registrations(parsed_api), API))
              .select("*", *[R.null_of(kind).alias(name) for name, kind in NEXT_STEP.items()]))
    intents = parse_intent_messages(messages).select(
        "seq", "ts", "email", "full_name", F.col("error_code").alias("_message_error"),
        intent_onboarding_error(F.col("goals"), F.col("date_of_birth"), F.col("ts"), codes).alias("next_error"),
        clean_goal_set(F.col("goals"), codes).alias("next_goals"), J.iso_date(F.col("date_of_birth")).alias("next_date_of_birth"))
    return others.unionByName(_from(R.check_signups(intents, F.col("_message_error"), tuple(NEXT_STEP)), INTENTS))


def parse_requests(requests: Requests, codes: Sequence[str] = GOAL_CODES,
                   reuse: Callable[[DataFrame], DataFrame] = no_reuse) -> tuple[DataFrame, DataFrame]:
    """All registrations, and all onboardings and gets, with the checks that need no other request.

    Copies of a request may be in ``requests``; they collapse after parsing, when rows are smaller, and
    leave the rows partitioned by ``seq``.  API requests to unknown routes are in neither.
    """
    parsed_api = reuse(with_parsed_body(routed(requests.api)))
    lookups = _from(R.check_onboardings(requests.onboards, codes).withColumn("route", F.lit("onboard")), ONBOARDS)
    return (distinct_commands(_registrations(requests.signups, parsed_api, requests.messages, codes)),
            distinct_commands(lookups.unionByName(_from(api.api_lookups(parsed_api, codes), API))))


def judge_registrations(registrations: DataFrame, taken: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Outcome of each registration, given the emails that are taken from the start (``email_norm``)."""
    return R.judge_registrations(registrations, R.accepted_registrations(registrations, taken), (*REGISTRATION_KEEPS, *keep))


def _completed() -> Column:
    return (F.col("source") == INTENTS) & F.col("next_error").isNull()


def created_members(judged: DataFrame) -> DataFrame:
    """The registrations that made a member, as targets of later requests."""
    return judged.filter(F.col("error_code").isNull()).select(
        F.col("member_id").alias("id"), F.col("seq").alias("registered_seq"), _completed().alias("stored_onboarded"))


def member_rows(judged: DataFrame) -> DataFrame:
    """The registrations that made a member, as rows of the member table before any later request.

    ``registered_seq`` is the registration, ``from_start`` tells whether its own intent onboarded the member.
    """
    done = lambda value: F.when(_completed(), value)
    return judged.filter(F.col("error_code").isNull()).select(
        F.col("member_id").alias("id"), F.col("email_norm").alias("email"), F.col("name_trim").alias("full_name"),
        F.coalesce(done(F.lit("ONBOARDED")), F.lit("REGISTERED")).alias("status"), done(F.array_join("next_goals", ",")).alias("goals"),
        done(F.col("next_date_of_birth")).alias("date_of_birth"), F.col("ts").alias("registered_at"), done(F.col("ts")).alias("onboarded_at"),
        F.col("seq").alias("registered_seq"), F.coalesce(_completed(), F.lit(False)).alias("from_start"))


def registration_ledger(judged: DataFrame) -> DataFrame:
    """Ledger rows of judged registrations; an intent that made a member has a second row for its onboarding."""
    second = judged.filter(F.col("error_code").isNull() & (F.col("source") == INTENTS)).select(
        "seq", "ts", F.lit(None).cast("string").alias("member_id_raw"), "member_id", F.col("next_error").alias("error_code"),
        F.when(_completed(), F.col("next_goals")).alias("goals"), F.when(_completed(), F.col("next_date_of_birth")).alias("date_of_birth"),
        *REGISTRATION_KEEPS)
    return R.register_ledger(judged, REGISTRATION_KEEPS).unionByName(R.onboard_ledger(second, REGISTRATION_KEEPS))


def judge_lookups(lookups: DataFrame, targets: DataFrame, reuse: Callable[[DataFrame], DataFrame] = no_reuse) -> DataFrame:
    """Onboardings and gets with their ``error_code``, given all members that they may name (``id, registered_seq, stored_onboarded``).

    Only the columns that decide meet the members; whole requests stay where their ``seq`` put them.
    """
    named = reuse(R.resolve_targets(lookups.select("seq", "route", "member_id_canon", "pre_error", "post_error"), targets))
    won = R.accepted_onboardings(named.filter(F.col("route") == "onboard")).select("seq", F.lit(True).alias("_won"))
    judged = lookups.join(named.filter("found_as is not null").select("seq", "found_as"), "seq", "left").join(won, "seq", "left")
    onboard = F.coalesce(R.onboarding_pre_winner_error(judged), F.when(F.col("_won").isNull(), F.lit("ALREADY_ONBOARDED")))
    return judged.select(*lookups.columns, F.when(F.col("route") == "onboard", onboard).otherwise(api.get_error()).alias("error_code"))


def onboarded_members(judged: DataFrame) -> DataFrame:
    """The lookups that onboarded a member: ``member_id, ts, goals, date_of_birth``."""
    return judged.filter((F.col("route") == "onboard") & F.col("error_code").isNull()).select(
        F.col("member_id_canon").alias("member_id"), "ts", F.col("goals_clean").alias("goals"), "date_of_birth")


def lookup_ledger(judged: DataFrame) -> DataFrame:
    """Ledger rows of judged onboardings and gets."""
    won = F.col("error_code").isNull()
    onboards = judged.filter(F.col("route") == "onboard").select(
        "seq", "ts", "member_id_raw", F.col("member_id_canon").alias("member_id"), "error_code", F.when(won, F.col("goals_clean")).alias("goals"),
        F.when(won, F.col("date_of_birth")).alias("date_of_birth"), "source")
    return (R.onboard_ledger(onboards, ["source"]).unionByName(api.get_ledger(judged.filter(F.col("route") == "get"), ["source"], F.col("error_code")))
            .select("*", *[R.null_of(kind).alias(name) for name, kind in NEXT_STEP.items()]))


def channel_ledger(requests: Requests, keys: DataFrame, codes: Sequence[str] = GOAL_CODES,
                   reuse: Callable[[DataFrame], DataFrame] = no_reuse) -> DataFrame:
    """Judge all requests against members given as keys (``id, email_norm, stored_onboarded``).

    Returns the columns of the replay ledger with ``source`` and the next step of intents.
    """
    registrations, lookups = map(reuse, parse_requests(requests, codes, reuse))
    judged = reuse(judge_registrations(registrations, keys))
    targets = R.member_targets(keys).unionByName(created_members(judged))
    return registration_ledger(judged).unionByName(lookup_ledger(reuse(judge_lookups(lookups, targets, reuse))))


def keys_after_events(keys: DataFrame, events: DataFrame) -> DataFrame:
    """Member keys once the members and onboardings of an event log are added."""
    new = events.filter(F.col("event_type") == MEMBER_REGISTERED).select(
        F.col("member_id").alias("id"), F.col("email").alias("email_norm"), F.lit(False).alias("stored_onboarded"))
    done = events.filter(F.col("event_type") == MEMBER_ONBOARDED).select(F.col("member_id").alias("id"), F.lit(True).alias("_done")).distinct()
    return (keys.unionByName(new).join(done, "id", "left")
            .select("id", "email_norm", (F.col("stored_onboarded") | F.coalesce("_done", F.lit(False))).alias("stored_onboarded")))


def refuse_reused_ids(ledger: DataFrame, store: DataFrame) -> None:
    """Raise if a member that the ledger creates has the id of a stored one."""
    refuse_stored_ids(accepted(ledger, "register").select(F.col("member_id").alias("id"), "seq"), store)


def refuse_stored_ids(created: DataFrame, store: DataFrame) -> None:
    """Raise if a new member (``id, seq``) has the id of a stored one."""
    reused = created.join(store.select("id"), "id", "left_semi").take(3)
    if reused:
        raise ReusedMemberId("ids of stored members given to new ones: " + ", ".join(f"{r.id} (seq {r.seq})" for r in reused))


# ---------------------------------------------------------------------------
# What the ledger shows


def accepted(ledger: DataFrame, command: str) -> DataFrame:
    return ledger.filter((F.col("command") == command) & F.col("error_code").isNull())


def _error_of_request() -> Column:
    """An intent answers for both of its steps; the first failure counts."""
    return F.coalesce(F.col("error_code"), F.when(F.col("source") == INTENTS, F.col("next_error")))


def request_outcomes(ledger: DataFrame) -> DataFrame:
    """One row per request: ``seq, source, member_id, error_code``."""
    return (ledger.filter((F.col("source") != INTENTS) | (F.col("command") == "register"))
            .select("seq", "source", "member_id", _error_of_request().alias("error_code")))


def unreadable_requests(outcomes: DataFrame, requests: Requests) -> DataFrame:
    """API bodies and agent messages that could not be read, as they came, with the reason."""
    bodies = _from(requests.api.select("seq", "ts", "body"), API).unionByName(_from(requests.messages.select("seq", "ts", "body"), INTENTS))
    bad = outcomes.filter(F.col("error_code").isin(*UNREADABLE)).select("seq", "error_code")
    return bodies.join(bad, "seq").distinct()


def members_by_channel(ledger: DataFrame, store: DataFrame) -> DataFrame:
    """Members counted by the channel that registered them and the one that onboarded them."""
    stored = store.select("id", F.lit("member_store").alias("registered_in"),
                          F.when(F.col("status") == "ONBOARDED", F.lit("member_store")).alias("_before"))
    new = accepted(ledger, "register").select(F.col("member_id").alias("id"), F.col("source").alias("registered_in"), R.null_of("string").alias("_before"))
    done = accepted(ledger, "onboard").select(F.col("member_id").alias("id"), F.col("source").alias("_in"))
    return (stored.unionByName(new).join(done, "id", "left")
            .groupBy("registered_in", F.coalesce("_before", "_in", F.lit("none")).alias("onboarded_in")).agg(F.count("*").alias("members")))


def onboarding_cohorts(ledger: DataFrame) -> DataFrame:
    """New members by the week of their registration and of their onboarding, with the share onboarded so far."""
    week = lambda ts: F.trunc(utc_date(F.col(ts)), "week")
    new = accepted(ledger, "register").select("member_id", week("ts").alias("registered_week"))
    done = accepted(ledger, "onboard").select("member_id", week("ts").alias("onboarded_week"))
    counts = new.join(done, "member_id", "left").groupBy("registered_week", "onboarded_week").agg(F.count("*").alias("members"))
    cohort = Window.partitionBy("registered_week")
    so_far = F.sum("members").over(cohort.orderBy(F.col("onboarded_week").asc_nulls_last())) / F.sum("members").over(cohort)
    return counts.select("*", F.when(F.col("onboarded_week").isNotNull(), so_far).alias("share_so_far"))


def member_timeline(ledger: DataFrame, store: DataFrame) -> DataFrame:
    """Every request that concerned a member, with the member's status just after it.

    A request refused because its email was taken concerns the members who hold that email.
    """
    stored = store.select("id", normalise_email(F.col("email")).alias("email_norm"), F.col("status").alias("_status"),
                          F.lit(None).cast("long").alias("_since"))
    new = accepted(ledger, "register").select(F.col("member_id").alias("id"), "email_norm", F.lit("REGISTERED").alias("_status"),
                                              F.col("seq").alias("_since"))
    done = accepted(ledger, "onboard").select(F.col("member_id").alias("id"), F.col("seq").alias("_onboarded"))
    members = stored.unionByName(new).join(done, "id", "left")
    answers = ledger.filter((F.col("source") != INTENTS) | (F.col("command") == "register")).select(
        "seq", "ts", "source", F.when(F.col("source") == INTENTS, F.lit("intent")).otherwise(F.col("command")).alias("request"),
        _error_of_request().alias("error_code"), "member_id", F.when(F.col("error_code") == "EMAIL_TAKEN", F.col("email_norm")).alias("email_norm"))
    named = answers.filter("member_id is not null").drop("email_norm").withColumnRenamed("member_id", "id").join(members.drop("email_norm"), "id")
    by_email = answers.filter("email_norm is not null").drop("member_id").join(members, "email_norm").drop("email_norm")
    status = (F.when(F.col("_onboarded") <= F.col("seq"), F.lit("ONBOARDED"))
              .when(F.col("_since").isNull() | (F.col("_since") <= F.col("seq")), F.col("_status")))
    return named.unionByName(by_email).select(F.col("id").alias("member_id"), "seq", "ts", "source", "request", "error_code", status.alias("status"))


def stranded_repairs(ledger: DataFrame) -> DataFrame:
    """Members left registered by a failed intent, each with the first later intent that would have onboarded them.

    Such a retry was refused only because the email was taken, by the very member it means.
    """
    stranded = (accepted(ledger, "register").filter(F.col("source") == INTENTS)
                .join(accepted(ledger, "onboard").select("member_id"), "member_id", "left_anti")
                .select("member_id", F.col("seq").alias("registered_seq"), "email_norm"))
    step = F.struct("seq", F.col("next_goals").alias("goals"), F.col("next_date_of_birth").alias("date_of_birth"), "ts")
    # The member's own registration is the first valid request for the email, so every refused one came later.
    retries = (ledger.filter((F.col("source") == INTENTS) & (F.col("error_code") == "EMAIL_TAKEN") & F.col("next_error").isNull())
               .groupBy("email_norm").agg(F.min_by(step, "seq").alias("_retry")))
    return stranded.join(retries, "email_norm", "left").select(
        "member_id", "registered_seq", F.col("_retry.seq").alias("repair_seq"), F.col("_retry.goals").alias("goals"),
        F.col("_retry.date_of_birth").alias("date_of_birth"), F.col("_retry.ts").alias("onboarded_at"))
