"""Named membership jobs over a folder of tables.

Each job takes a session and the folder holding the membership tables
(``signup_requests``, ``onboarding_requests``, ``api_requests``,
``intent_messages``, ``member_store``, ``member_saves``, ``chat_turns``,
``goal_catalog``, one Parquet table each) and returns a DataFrame.  Jobs that
keep state or publish tables write them under a fresh folder below
``spark.checkpoint.dir`` (or ``out_dir`` when given) and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.functions import members as M
from memberflow.functions.members import clean_goal_set
from memberflow.functions.messages import outcome_status, rejection_detail
from memberflow.functions.text import utf16_units
from memberflow.operators import audit, conversations, sketches, upsert, views
from memberflow.operators.sequences import block_of
from memberflow.plans import api, chat, intents, replay
from memberflow.plans.reuse import Reuse
from memberflow.session import new_work_dir
from memberflow.sources import events as event_log
from memberflow.sources import store as S
from memberflow.sources.intents import parse_intent_messages
from memberflow.sources.requests import parse_onboarding_bodies as parse_onboarding_requests
from memberflow.sources.requests import parse_signup_bodies as parse_signup_requests
from memberflow.sources.tables import goal_codes, read_commands, read_table

#: Default date the stored table is validated against (birth dates must lie before it).
DEFAULT_AS_OF = dt.date(2026, 7, 3)
#: Default instant given to tasks drawn from chat transcripts, which carry no clock.
DEFAULT_CHAT_AS_OF = dt.datetime(2026, 7, 3, 0, 0, 0, tzinfo=dt.timezone.utc)


def _as_of(as_of: dt.date | None):
    return F.lit(as_of or DEFAULT_AS_OF).cast("date")


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, job)


def _with_quarantine(spark: SparkSession, df: DataFrame, rejected, out_dir: str) -> DataFrame:
    """Write ``df`` once, set its rejected rows aside under ``quarantine``, return it read back.

    ``rejected`` is the condition marking a row to set aside; the quarantine
    is derived from the written table, so the plan runs once.
    """
    df.write.mode("overwrite").parquet(f"{out_dir}/result")
    written = spark.read.parquet(f"{out_dir}/result")
    written.filter(rejected).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return written


# ---------------------------------------------------------------------------
# Cleaning and validation of sign-ups and onboarding requests


def clean_signup_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised email of each sign-up and its shape check (EMAIL_BLANK / EMAIL_INVALID)."""
    s = read_commands(spark, tables_dir, "signup_requests")
    return s.select("seq", M.normalise_email(F.col("email")).alias("email_norm"),
                    M.email_error(F.col("email")).alias("error_code"))


def clean_signup_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed name of each sign-up, its UTF-16 length and NAME_BLANK / NAME_TOO_LONG."""
    s = read_commands(spark, tables_dir, "signup_requests")
    trimmed = M.trim_name(F.col("full_name"))
    return s.select("seq", trimmed.alias("name_trim"), utf16_units(trimmed).alias("length_units"),
                    M.name_error(F.col("full_name")).alias("error_code"))


def canonical_member_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical UUID text of each onboarding request's member id, or ID_INVALID."""
    o = read_commands(spark, tables_dir, "onboarding_requests")
    canon = M.canonical_member_id(F.col("member_id"))
    return o.select("seq", canon.alias("member_id_canon"),
                    F.when(canon.isNull(), F.lit("ID_INVALID")).alias("error_code"))


def clean_onboarding_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct goals of each onboarding request in catalog order, or GOAL_UNKNOWN / GOALS_EMPTY."""
    codes = goal_codes(spark, tables_dir)
    o = read_commands(spark, tables_dir, "onboarding_requests")
    error = M.goals_error(F.col("goals"), codes)
    return o.select("seq", F.when(error.isNull(), M.clean_goal_set(F.col("goals"), codes)).alias("goals_clean"),
                    error.alias("error_code"))


def check_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DOB_NOT_PAST when a birth date is not strictly before the request's UTC date."""
    o = read_commands(spark, tables_dir, "onboarding_requests")
    as_of = M.utc_date(F.col("ts"))
    return o.select("seq", as_of.alias("as_of_date"),
                    F.when(M.dob_not_past(F.col("date_of_birth"), as_of), F.lit("DOB_NOT_PAST")).alias("error_code"))


def assign_member_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member id each sign-up would create if accepted."""
    s = read_commands(spark, tables_dir, "signup_requests")
    return s.select("seq", M.member_id_for_seq(F.col("seq")).alias("member_id"))


def signup_validation_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ups failing a check that needs no other row, with status and message."""
    checked = replay.check_signups(read_commands(spark, tables_dir, "signup_requests"))
    failed = checked.filter(F.col("field_error").isNotNull())
    return failed.select("seq", F.col("field_error").alias("error_code"), F.lit(400).alias("status"),
                         rejection_detail(F.col("field_error"), email_norm=F.col("email_norm")).alias("detail"))


def onboarding_validation_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Onboarding requests failing a check that needs no member state."""
    codes = goal_codes(spark, tables_dir)
    c = replay.check_onboardings(read_commands(spark, tables_dir, "onboarding_requests"), codes)
    error = F.coalesce(F.col("pre_error"), F.when(F.col("member_id_canon").isNull(), F.lit("ID_INVALID")),
                       F.col("post_error"))
    return c.select("seq", error.alias("error_code"), F.lit(400).alias("status")).filter(
        F.col("error_code").isNotNull())


# ---------------------------------------------------------------------------
# Parsing raw requests and intents


def parse_signup_bodies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registration requests of the API log as register commands; rejected bodies are quarantined."""
    api_log = read_commands(spark, tables_dir, "api_requests")
    out = _out(spark, "parse_signup_bodies", out_dir)
    written = _with_quarantine(spark, parse_signup_requests(api_log, ["body"]), F.col("error_code").isNotNull(), out)
    return written.select("seq", "ts", "email", "full_name", "error_code")


def parse_onboarding_bodies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Onboarding requests of the API log as onboarding commands; rejected bodies are quarantined."""
    codes = goal_codes(spark, tables_dir)
    api_log = read_commands(spark, tables_dir, "api_requests")
    out = _out(spark, "parse_onboarding_bodies", out_dir)
    written = _with_quarantine(spark, parse_onboarding_requests(api_log, codes, ["body"]), F.col("error_code").isNotNull(), out)
    return written.select("seq", "ts", "raw_member_id", "goals", "date_of_birth", "error_code")


def parse_intent_messages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Agent intent messages parsed as JSON intents; malformed ones are quarantined with the raw text."""
    parsed = parse_intent_messages(read_commands(spark, tables_dir, "intent_messages"))
    out = _out(spark, "parse_intent_messages", out_dir)
    written = _with_quarantine(spark, parsed, F.col("error_code") == "INTENT_MALFORMED", out)
    return written.drop("body")


def route_intents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed intents split into ready ones and ones needing a follow-up question."""
    return conversations.route_intents(parse_intent_messages(read_commands(spark, tables_dir, "intent_messages")))


def merge_command_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four command tables as one ordered log of distinct commands, with 1-based positions."""
    from memberflow.operators.ranking import merged_command_log, with_positions
    log = merged_command_log(spark, tables_dir)
    return with_positions(spark, log, "seq", _out(spark, "merge_command_log", out_dir))


# ---------------------------------------------------------------------------
# Bulk registration, onboarding and the command replay


def register_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Outcome of each sign-up judged against stored members and earlier sign-ups.

    Writes the outcomes, the member table with the new members (REGISTERED,
    no profile) and one MemberRegistered event per accepted sign-up.
    """
    out = _out(spark, "register_batch", out_dir)
    store = read_table(spark, tables_dir, "member_store")
    with Reuse() as reuse:
        checked = reuse(replay.check_signups(read_commands(spark, tables_dir, "signup_requests")))
        accepted = replay.accepted_registrations(checked, replay.stored_member_keys(store))
        ledger = replay.register_ledger(replay.judge_registrations(checked, accepted))
        ledger.write.mode("overwrite").parquet(f"{out}/ledger")
    ledger = spark.read.parquet(f"{out}/ledger")
    _write_batch_outputs(ledger, store, out, batch_id)
    return ledger.select("seq", "member_id", "error_code", "status")


def signup_retry_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each refused sign-up, the next one with the same email and the time until then, to size retry storms."""
    raw = read_table(spark, tables_dir, "signup_requests")
    judged = replay.register_batch(read_commands(spark, tables_dir, "signup_requests"), read_table(spark, tables_dir, "member_store"))
    path = f"{new_work_dir(spark, 'signup_retry_intervals')}/judged"
    judged.write.parquet(path)
    return replay.retry_intervals(spark.read.parquet(path), block_of("seq", raw))


def onboard_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Outcome of each onboarding request judged against the stored members only.

    Writes the outcomes, the member table with onboarded members upserted
    and one MemberOnboarded event per accepted request.
    """
    out = _out(spark, "onboard_batch", out_dir)
    codes = goal_codes(spark, tables_dir)
    store = read_table(spark, tables_dir, "member_store")
    judged = replay.onboard_batch(read_commands(spark, tables_dir, "onboarding_requests"), store, codes)
    replay.onboard_ledger(judged).write.mode("overwrite").parquet(f"{out}/ledger")
    ledger = spark.read.parquet(f"{out}/ledger")
    _write_batch_outputs(ledger, store, out, batch_id)
    return ledger.select("seq", "member_id", "error_code", "status", "goals")


def _write_batch_outputs(ledger: DataFrame, store: DataFrame, out: str, batch_id: int) -> None:
    """Write the outcomes, the member table and the events a ledger implies; events of other batches stay."""
    replay.outcomes_from_ledger(ledger).write.mode("overwrite").parquet(f"{out}/outcomes")
    event_log.write_events(replay.events_from_ledger(ledger), f"{out}/events", batch_id)
    replay.members_from_ledger(store, ledger).write.mode("overwrite").parquet(f"{out}/members")


def replay_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(sign-ups, onboarding requests, stored members) with copies collapsed."""
    return (read_commands(spark, tables_dir, "signup_requests"),
            read_commands(spark, tables_dir, "onboarding_requests"),
            read_table(spark, tables_dir, "member_store"))


def write_replay_ledger(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Compute the replay's command ledger once, write it under ``out_dir`` and read it back.

    Intermediates read by several branches are persisted while the ledger is
    written; every output of the replay derives from the written ledger.
    """
    signups, onboards, store = replay_tables(spark, tables_dir)
    codes = goal_codes(spark, tables_dir)
    with Reuse() as reuse:
        ledger = replay.replay_ledger(signups, onboards, store, codes, reuse=reuse)
        ledger.write.mode("overwrite").parquet(f"{out_dir}/ledger")
    return spark.read.parquet(f"{out_dir}/ledger")


def run_replay(spark: SparkSession, tables_dir: str, out_dir: str, batch_id: int = 0) -> dict[str, DataFrame]:
    """Replay the command log and write its outputs under ``out_dir``.

    The ledger is written once and every output derives from it, so the
    replay plan runs once.  Tables: ``ledger``, ``outcomes``, ``members``
    (flat layout) and ``events`` (partitioned by event type).  Every write
    replaces its own folder, so a rerun on the same input leaves each table
    unchanged.  A run with another ``batch_id`` adds its events to those of
    earlier ones.
    """
    store = read_table(spark, tables_dir, "member_store")
    ledger = write_replay_ledger(spark, tables_dir, out_dir)
    replay.outcomes_from_ledger(ledger).write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    event_log.write_events(replay.events_from_ledger(ledger), f"{out_dir}/events", batch_id)
    replay.members_from_ledger(store, ledger).write.mode("overwrite").parquet(f"{out_dir}/members")
    return {
        "ledger": ledger,
        "outcomes": spark.read.parquet(f"{out_dir}/outcomes"),
        "members": spark.read.parquet(f"{out_dir}/members"),
        "events": event_log.read_events(spark, f"{out_dir}/events"),
    }


def replay_member_commands(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every sign-up and onboarding in seq order; one outcome per command (tables written)."""
    return run_replay(spark, tables_dir, _out(spark, "replay_member_commands", out_dir))["outcomes"]


def member_table_after_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The member table the replay writes: stored rows, onboardings applied, new members added."""
    return run_replay(spark, tables_dir, _out(spark, "member_table_after_replay", out_dir))["members"]


def write_member_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """The replay's events appended, as batch ``batch_id``, to a durable log partitioned by event type, read back."""
    return run_replay(spark, tables_dir, _out(spark, "write_member_events", out_dir), batch_id)["events"]


def _ledger(spark: SparkSession, tables_dir: str, job: str = "replay_ledger") -> DataFrame:
    """The replay ledger, written once to a work folder and read back."""
    return write_replay_ledger(spark, tables_dir, new_work_dir(spark, job))


def member_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per accepted command of the replay."""
    return replay.events_from_ledger(_ledger(spark, tables_dir))


def rejection_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rejected command of the replay with its HTTP status and message."""
    led = _ledger(spark, tables_dir)
    return led.filter(F.col("error_code").isNotNull()).select("seq", "error_code", "status", "detail")


def _outcome_counts(judged: DataFrame) -> DataFrame:
    return (judged.groupBy(F.coalesce(F.col("error_code"), F.lit("ACCEPTED")).alias("outcome"))
            .agg(F.count("*").alias("requests")))


def signup_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration outcomes of the replay counted by error code (ACCEPTED included)."""
    signups, _, store = replay_tables(spark, tables_dir)  # onboarding never changes who can register
    return _outcome_counts(replay.register_batch(signups, store))


def onboarding_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Onboarding outcomes of the replay counted by error code (ACCEPTED included)."""
    return _outcome_counts(_ledger(spark, tables_dir).filter(F.col("command") == "onboard"))


def _members_after_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay.members_from_ledger(read_table(spark, tables_dir, "member_store"),
                                      _ledger(spark, tables_dir, "members_after_replay"))


def member_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of the replayed table counted by status as written."""
    return _members_after_replay(spark, tables_dir).groupBy("status").agg(F.count("*").alias("members"))


def pending_onboarding_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members still REGISTERED after the replay, for follow-up."""
    m = _members_after_replay(spark, tables_dir)
    return m.filter(F.col("status") == "REGISTERED").select("id", "email", "registered_at")


def member_goal_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Onboarded members after the replay counted per goal, in catalog order, for the onboarding report.

    Goals are exploded from the flat member table (a narrow operation) and
    counted with a grouped count; the five-row catalog adds labels.
    """
    members = _members_after_replay(spark, tables_dir).filter(F.col("status") == "ONBOARDED")
    per_goal = (members.select(F.explode(clean_goal_set(S.goal_tokens(F.col("goals")), goal_codes(spark, tables_dir))).alias("goal"))
                .groupBy("goal").agg(F.count("*").alias("members")))
    catalog = read_table(spark, tables_dir, "goal_catalog")
    return (catalog.join(per_goal, "goal", "left")
            .select("goal", "label", "position", F.coalesce(F.col("members"), F.lit(0)).cast("bigint")
                    .alias("members")))


def onboarding_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from registration to onboarding for members both registered and onboarded by the replay.

    One row: how many such members, and the approximate 50th, 90th and 99th
    percentiles and the maximum of the delay (``percentile_approx`` keeps a
    fixed-size digest per task, so no delays are gathered in one place).
    """
    led = _ledger(spark, tables_dir, "onboarding_latency")
    regs = led.filter((F.col("command") == "register") & F.col("error_code").isNull()).select(
        "member_id", F.col("ts").alias("registered_at"))
    onbs = led.filter((F.col("command") == "onboard") & F.col("error_code").isNull()).select(
        "member_id", F.col("ts").alias("onboarded_at"))
    hours = (F.unix_micros("onboarded_at") - F.unix_micros("registered_at")) / F.lit(3_600_000_000)
    delays = regs.join(onbs, "member_id").select(hours.alias("hours"))
    return delays.agg(
        F.count("*").alias("members"),
        F.percentile_approx("hours", 0.5).alias("p50_hours"),
        F.percentile_approx("hours", 0.9).alias("p90_hours"),
        F.percentile_approx("hours", 0.99).alias("p99_hours"),
        F.max("hours").alias("max_hours"))


def early_onboarding_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Onboardings refused as not found only because the member registered later in the log."""
    led = _ledger(spark, tables_dir)
    nf = led.filter((F.col("command") == "onboard") & (F.col("error_code") == "MEMBER_NOT_FOUND")).select(
        "seq", "member_id")
    regs = led.filter((F.col("command") == "register") & F.col("error_code").isNull()).select(
        "member_id", F.col("seq").alias("registered_seq"))
    return (nf.join(regs, "member_id").filter(F.col("registered_seq") > F.col("seq"))
            .select("seq", "member_id", "registered_seq", (F.col("registered_seq") - F.col("seq")).alias("seq_gap")))


def split_taken_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sign-ups flagged by whether a stored member already holds their email."""
    s = clean_signup_emails(spark, tables_dir).filter(F.col("error_code").isNull())
    return views.split_taken(s, read_table(spark, tables_dir, "member_store"))


def find_members_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct valid sign-up email, the stored members holding it."""
    s = clean_signup_emails(spark, tables_dir).filter(F.col("error_code").isNull())
    return views.find_members_by_email(s, read_table(spark, tables_dir, "member_store"))


def first_registration_per_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised email: the first valid sign-up, how many there are, and whether it wins."""
    checked = replay.check_signups(read_commands(spark, tables_dir, "signup_requests"))
    firsts = replay.first_valid_per_email(checked)
    stored = (replay.stored_member_keys(read_table(spark, tables_dir, "member_store"))
              .select("email_norm").distinct().withColumn("stored", F.lit(True)))
    j = firsts.join(stored, "email_norm", "left")
    is_stored = F.coalesce(F.col("stored"), F.lit(False))
    return j.select("email_norm", F.col("seq").alias("first_seq"), "valid_requests", is_stored.alias("stored"),
                    F.when(~is_stored, F.col("seq")).alias("winner_seq"))


def _resolved_onboardings(spark: SparkSession, tables_dir: str) -> DataFrame:
    signups, onboards, store = replay_tables(spark, tables_dir)
    codes = goal_codes(spark, tables_dir)
    keys = replay.stored_member_keys(store)
    accepted = replay.accepted_registrations(replay.check_signups(signups), keys)
    checked = replay.check_onboardings(onboards, codes)
    return replay.resolve_targets(checked, replay.member_targets(keys, accepted))


def resolve_onboarding_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each onboarding request with a valid id and the member that existed when it arrived."""
    r = _resolved_onboardings(spark, tables_dir).filter(F.col("member_id_canon").isNotNull())
    return r.select("seq", "member_id_canon", "found_as", "registered_seq")


def first_onboarding_per_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: the first onboarding passing every check but once-only, and whether it wins."""
    firsts = replay.first_valid_per_member(_resolved_onboardings(spark, tables_dir))
    return firsts.select("member_id_canon", F.col("seq").alias("first_seq"), "valid_requests",
                         "stored_onboarded", F.when(~F.col("stored_onboarded"), F.col("seq")).alias("winner_seq"))


# ---------------------------------------------------------------------------
# The stored member table


def _loaded(spark: SparkSession, tables_dir: str, as_of: dt.date | None) -> DataFrame:
    return S.load_members(read_table(spark, tables_dir, "member_store"), _as_of(as_of), goal_codes(spark, tables_dir))


def load_member_store(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Every stored row parsed and re-validated; rows with a ``problem`` are quarantined with it."""
    out = _out(spark, "load_member_store", out_dir)
    return _with_quarantine(spark, _loaded(spark, tables_dir, as_of), F.col("problem").isNotNull(), out)


def member_view(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The read view of each clean stored member."""
    return views.member_view(_loaded(spark, tables_dir, as_of))


def member_welcome_messages(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """First name, goal labels and welcome line of each clean stored member."""
    return views.member_messages(views.member_view(_loaded(spark, tables_dir, as_of)))


def store_members_flat(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Clean stored members written back in the flat layout; returns the table read back."""
    path = f"{_out(spark, 'store_members_flat', out_dir)}/members"
    S.write_members_flat(S.to_flat(S.clean_members(_loaded(spark, tables_dir, as_of))), path)
    return S.read_member_store(spark, path)


def export_member_json(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """One camel-case JSON document per clean member, written one per line."""
    docs = S.member_json(S.clean_members(_loaded(spark, tables_dir, as_of)))
    path = f"{_out(spark, 'export_member_json', out_dir)}/members_json"
    docs.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    S.write_json_lines(written, f"{path}_lines")
    return written


def get_members_by_id(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every GET of the API log answered against the stored members."""
    from memberflow.sources.requests import routed
    gets = read_commands(spark, tables_dir, "api_requests").filter(F.col("method") == "GET")
    r = routed(gets).filter(F.col("route") == "get")
    return views.get_members(r.select("seq", F.col("raw_member_id").alias("raw_id")),
                             _loaded(spark, tables_dir, as_of))


def audit_member_store(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Rows breaking each constraint of the stored table (all rules, zero included)."""
    return audit.audit_store(read_table(spark, tables_dir, "member_store"), _as_of(as_of),
                             goal_codes(spark, tables_dir))


def store_email_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored emails that collide once trimmed and lower-cased."""
    return audit.email_collisions(read_table(spark, tables_dir, "member_store"))


def upsert_member_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored table with the member saves merged in (latest save per id wins), written and read back."""
    merged = upsert.upsert_members(read_table(spark, tables_dir, "member_store"),
                                   read_table(spark, tables_dir, "member_saves"))
    path = f"{_out(spark, 'upsert_member_store', out_dir)}/members"
    S.write_members_flat(merged, path)
    return S.read_member_store(spark, path)


# ---------------------------------------------------------------------------
# Sign-up email statistics


def _valid_signup_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_signup_emails(spark, tables_dir).filter(F.col("error_code").isNull())


def hot_signup_emails(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` normalised emails with most valid sign-up requests."""
    return sketches.top_keys(_valid_signup_emails(spark, tables_dir), "email_norm", k)


def approx_distinct_signup_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct valid normalised sign-up emails (HyperLogLog++).

    Copies of a request cannot change a distinct count, so the raw table is
    read without collapsing copies and without any shuffle of the emails.
    """
    s = read_table(spark, tables_dir, "signup_requests")
    valid = s.select(M.normalise_email(F.col("email")).alias("email_norm"),
                     M.email_error(F.col("email")).alias("error_code")).filter(F.col("error_code").isNull())
    return sketches.approx_distinct(valid, "email_norm")


def approx_top_signup_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails carrying a large share of valid sign-ups, with their request counts."""
    return sketches.heavy_hitters(_valid_signup_emails(spark, tables_dir), "email_norm", min_share=0.0075)


# ---------------------------------------------------------------------------
# The raw API log


def write_api_ledger(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Judge the API log once, write its ledger under ``out_dir`` and read it back."""
    store = read_table(spark, tables_dir, "member_store")
    with Reuse() as reuse:
        ledger = api.api_ledger(read_commands(spark, tables_dir, "api_requests"), store,
                                goal_codes(spark, tables_dir), reuse)
        ledger.write.mode("overwrite").parquet(f"{out_dir}/ledger")
    return spark.read.parquet(f"{out_dir}/ledger")


def run_api_log(spark: SparkSession, tables_dir: str, out_dir: str, batch_id: int = 0) -> dict[str, DataFrame]:
    """Serve the API log and write responses, the member table and the event log under ``out_dir``."""
    store = read_table(spark, tables_dir, "member_store")
    ledger = write_api_ledger(spark, tables_dir, out_dir)
    api.api_responses(ledger, store, goal_codes(spark, tables_dir)).write.mode("overwrite").parquet(
        f"{out_dir}/responses")
    event_log.write_events(replay.events_from_ledger(ledger), f"{out_dir}/events", batch_id)
    replay.members_from_ledger(store, ledger).write.mode("overwrite").parquet(f"{out_dir}/members")
    return {"responses": spark.read.parquet(f"{out_dir}/responses"),
            "members": spark.read.parquet(f"{out_dir}/members"),
            "events": event_log.read_events(spark, f"{out_dir}/events")}


def serve_api_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every request of the API log answered in seq order (tables written)."""
    return run_api_log(spark, tables_dir, _out(spark, "serve_api_requests", out_dir))["responses"]


def api_response_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses of the served API log counted by route and HTTP status."""
    ledger = write_api_ledger(spark, tables_dir, new_work_dir(spark, "api_response_status_counts"))
    return (ledger.groupBy(F.col("command").alias("route"), "status")
            .agg(F.count("*").alias("requests")))


def api_get_after_onboarding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gets answered 200 whose member an earlier request of the log onboarded, with the view they must show."""
    return api.gets_after_onboarding(write_api_ledger(spark, tables_dir, new_work_dir(spark, "api_get_after_onboarding")))


# ---------------------------------------------------------------------------
# Agent intents


def write_intent_tasks(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run every intent once, write the task table under ``out_dir`` and read it back."""
    with Reuse() as reuse:
        tasks = intents.intent_tasks(read_commands(spark, tables_dir, "intent_messages"),
                                     read_table(spark, tables_dir, "member_store"), goal_codes(spark, tables_dir),
                                     reuse=reuse)
        tasks.write.mode("overwrite").parquet(f"{out_dir}/tasks")
    return spark.read.parquet(f"{out_dir}/tasks")


def _tasks(spark: SparkSession, tables_dir: str, job: str = "intent_tasks") -> DataFrame:
    return write_intent_tasks(spark, tables_dir, new_work_dir(spark, job))


def run_intents(spark: SparkSession, tables_dir: str, out_dir: str, batch_id: int = 0) -> dict[str, DataFrame]:
    """Run every intent and write tasks, the member table and the event log under ``out_dir``."""
    store = read_table(spark, tables_dir, "member_store")
    tasks = write_intent_tasks(spark, tables_dir, out_dir)
    ledger = intents.intent_ledger(tasks)
    event_log.write_events(replay.events_from_ledger(ledger), f"{out_dir}/events", batch_id)
    replay.members_from_ledger(store, ledger).write.mode("overwrite").parquet(f"{out_dir}/members")
    (tasks.filter(F.col("error_code") == "INTENT_MALFORMED").select("seq", "ts", "body")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    return {"tasks": tasks, "members": spark.read.parquet(f"{out_dir}/members"),
            "events": event_log.read_events(spark, f"{out_dir}/events")}


def register_and_onboard_intents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each intent registered then onboarded, without rollback; completed or failed (tables written)."""
    tasks = run_intents(spark, tables_dir, _out(spark, "register_and_onboard_intents", out_dir))["tasks"]
    return tasks.select("seq", "state", "member_id", "member_status", "error_code")


def intent_task_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final message of each agent task."""
    return intents.task_messages(_tasks(spark, tables_dir))


def intent_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent task outcomes: COMPLETED or the failure code, counted."""
    t = _tasks(spark, tables_dir)
    outcome = F.when(F.col("state") == "completed", F.lit("COMPLETED")).otherwise(F.col("error_code"))
    return t.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("intents"))


def stranded_intent_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intents that registered a member but failed at onboarding, with later colliding retries."""
    return intents.stranded_members(_tasks(spark, tables_dir))


# ---------------------------------------------------------------------------
# Chat transcripts


def conversation_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user turn: the conversation history so far, with model-facing roles."""
    return conversations.conversation_context(read_table(spark, tables_dir, "chat_turns"))


def conversation_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversation: counted user turns, where the session stops and what is ignored after it."""
    return conversations.conversation_sessions(read_table(spark, tables_dir, "chat_turns"))


def extract_intents_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intent after each user turn, from fixed text rules."""
    return conversations.extract_intents_by_rules(read_table(spark, tables_dir, "chat_turns"),
                                                  goal_codes(spark, tables_dir))


def extract_intents_with_model(spark: SparkSession, tables_dir: str,
                               model: conversations.IntentModel | None = None) -> DataFrame:
    """The intent after each user turn from a language model (an offline keyword model by default)."""
    context = conversations.conversation_context(read_table(spark, tables_dir, "chat_turns"))
    return conversations.extract_intents_with_model(context, model or conversations.keyword_model,
                                                    goal_codes(spark, tables_dir))


def first_complete_intent_per_conversation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversation, the first complete intent (rules extractor), handed on as an agent message."""
    complete = conversations.first_complete_intents(extract_intents_by_rules(spark, tables_dir))
    body = conversations.intent_body(F.col("full_name"), F.col("email"), F.col("goals"), F.col("date_of_birth"))
    return complete.withColumn("body", body)


def conversation_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow-up question for each user turn whose intent (rules extractor) is incomplete."""
    return conversations.followups(extract_intents_by_rules(spark, tables_dir))


def run_chat_intake(spark: SparkSession, tables_dir: str, out_dir: str, model: conversations.IntentModel | None = None,
                    as_of: dt.datetime | None = None, batch_id: int = 0) -> dict[str, DataFrame]:
    """Chat transcripts to members: writes intents, tasks, outcomes, the member table and the events under ``out_dir``.

    Intents and tasks are written before they are used, so the model runs once per user turn
    however many steps read them.
    """
    codes, store = goal_codes(spark, tables_dir), read_table(spark, tables_dir, "member_store")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")
    context = conversations.conversation_context(read_table(spark, tables_dir, "chat_turns"))
    found = written(conversations.extract_intents_with_model(context, model or conversations.keyword_model, codes), "intents")
    complete = conversations.first_complete_intents(found)
    tasks = written(chat.intake_tasks(complete, store, F.lit(as_of or DEFAULT_CHAT_AS_OF).cast("timestamp"), codes), "tasks")
    ledger = intents.intent_ledger(tasks)
    event_log.write_events(replay.events_from_ledger(ledger), f"{out_dir}/events", batch_id)
    return {"outcomes": written(chat.intake_outcomes(found, complete, tasks), "outcomes"),
            "members": written(replay.members_from_ledger(store, ledger), "members"),
            "events": event_log.read_events(spark, f"{out_dir}/events")}


def chat_intake_to_members(spark: SparkSession, tables_dir: str, model: conversations.IntentModel | None = None,
                           as_of: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Chat transcripts to members end to end: extract, follow up, register and onboard (tables written)."""
    return run_chat_intake(spark, tables_dir, _out(spark, "chat_intake_to_members", out_dir), model, as_of)["outcomes"]
