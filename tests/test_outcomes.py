"""Named jobs over a few made-up requests, with the expected results written by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from memberflow import jobs
from memberflow.operators.conversations import extract_intents_by_rules
from memberflow.operators.views import get_members
from memberflow.schemas import GOAL_CODES, TABLE_SCHEMAS
from memberflow.sources.store import load_members
from tests.serial_model import member_id

DAY = dt.datetime(2026, 3, 4, 12, tzinfo=dt.timezone.utc)
OLD, DONE, UNKNOWN = (f"{i:08d}-0000-0000-0000-000000000000" for i in (1, 2, 3))
NEW = member_id(1)

SIGNUPS = [(1, "New@x.org", "New One"), (2, " new@X.org", "Again"), (3, " ", "N"), (4, "bad", "N"), (5, "b@x.org", "n" * 121), (6, "old@x.org", "N"), (7, "c@x.org", "")]
ONBOARDS = [(10, NEW, ["EAT_WELL", "SLEEP_BETTER"], None), (11, NEW.upper(), ["EAT_WELL"], None), (12, UNKNOWN, ["EAT_WELL"], None), (13, "x", ["EAT_WELL"], None),
            (14, OLD, [], None), (15, OLD, ["EAT_WELL"], DAY.date()), (16, OLD, ["FLY"], None), (17, DONE, ["EAT_WELL"], None)]
API = [(20, "POST", "/api/members", '{"email": "api@x.org", "fullName": 1.50}'), (21, "POST", "/api/members", "{"), (22, "GET", f"/api/members/{OLD}", None),
       (23, "GET", f"/api/members/{UNKNOWN}", None), (24, "GET", "/api/members/x", None), (25, "PUT", "/api/members", None),
       (26, "POST", f"/api/members/{DONE}/onboarding", '{"goals": ["EAT_WELL"]}')]
INTENTS = [(30, {"full_name": "In Tent", "email": "in@x.org", "goals": ["EAT_WELL"], "date_of_birth": ""}), (31, {"full_name": "", "goals": []}), (32, "hello"),
           (33, {"full_name": "In Tent", "email": "IN@x.org", "goals": ["EAT_WELL"]}), (34, {"full_name": "A", "email": "a@x.org", "goals": ["FLY"]})]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    stored = [(OLD, "old@x.org", "Old", "REGISTERED", None, None, DAY, None), (DONE, "done@x.org", "Done", "ONBOARDED", "EAT_WELL", None, DAY, DAY)]
    tables = {"signup_requests": [(s, DAY, *x) for s, *x in SIGNUPS], "onboarding_requests": [(s, DAY + dt.timedelta(hours=6), *x) for s, *x in ONBOARDS],
              "api_requests": [(s, DAY, *x) for s, *x in API], "member_store": stored,
              "intent_messages": [(s, DAY, "t", x if isinstance(x, str) else json.dumps(x)) for s, x in INTENTS],
              "goal_catalog": [(g, i, g.lower()) for i, g in enumerate(GOAL_CODES, 1)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_rejections_have_their_status_and_message(spark, folder):
    got = {r.seq: (r.error_code, r.status, r.detail) for r in jobs.rejection_statuses(spark, folder).collect()}
    taken = lambda email: ("EMAIL_TAKEN", 409, f"Email {email} is already registered")
    done = lambda member: ("ALREADY_ONBOARDED", 409, f"Member {member} has already completed onboarding")
    assert got.pop(13)[:2] == ("ID_INVALID", 400) and got.pop(16)[:2] == ("GOAL_UNKNOWN", 400)
    assert got == {
        2: taken("new@x.org"), 6: taken("old@x.org"), 3: ("EMAIL_BLANK", 400, "Email must not be blank"),
        4: ("EMAIL_INVALID", 400, "Email 'bad' is not a valid email address"), 7: ("NAME_BLANK", 400, "Full name must not be blank"),
        5: ("NAME_TOO_LONG", 400, "Full name must be at most 120 characters"), 11: done(NEW), 17: done(DONE),
        12: ("MEMBER_NOT_FOUND", 404, f"Member {UNKNOWN} was not found"), 14: ("GOALS_EMPTY", 400, "Onboarding requires at least one wellness goal"),
        15: ("DOB_NOT_PAST", 400, "Date of birth must be in the past")}


def test_onboard_batch_sees_stored_members_only(spark, folder):
    got = {r.seq: (r.member_id, r.error_code, r.status) for r in jobs.onboard_batch(spark, folder).collect()}
    assert got == {10: (NEW, "MEMBER_NOT_FOUND", 404), 11: (NEW, "MEMBER_NOT_FOUND", 404), 12: (UNKNOWN, "MEMBER_NOT_FOUND", 404), 13: (None, "ID_INVALID", 400),
                   14: (OLD, "GOALS_EMPTY", 400), 15: (OLD, "DOB_NOT_PAST", 400), 16: (OLD, "GOAL_UNKNOWN", 400), 17: (DONE, "ALREADY_ONBOARDED", 409)}


def test_member_reports(spark, folder):
    assert {tuple(r) for r in jobs.member_status_counts(spark, folder).collect()} == {("ONBOARDED", 2), ("REGISTERED", 1)}
    assert [(r.id, r.email) for r in jobs.pending_onboarding_members(spark, folder).collect()] == [(OLD, "old@x.org")]
    assert tuple(jobs.onboarding_latency(spark, folder).first()) == (1, 6.0, 6.0, 6.0, 6.0)
    assert {tuple(r) for r in jobs.signup_outcome_counts(spark, folder).collect()} == {
        ("ACCEPTED", 1), ("EMAIL_TAKEN", 2), ("EMAIL_BLANK", 1), ("EMAIL_INVALID", 1), ("NAME_TOO_LONG", 1), ("NAME_BLANK", 1)}


def test_api_and_intent_reports(spark, folder):
    assert {tuple(r) for r in jobs.api_response_status_counts(spark, folder).collect()} == {
        ("register", 201, 1), ("register", 400, 1), ("get", 200, 1), ("get", 404, 1), ("get", 400, 1), ("unknown", 404, 1), ("onboard", 409, 1)}
    assert {tuple(r) for r in jobs.intent_outcome_counts(spark, folder).collect()} == {
        ("COMPLETED", 1), ("INTENT_INCOMPLETE", 1), ("INTENT_MALFORMED", 1), ("EMAIL_TAKEN", 1), ("GOAL_UNKNOWN", 1)}


def test_intents_are_routed(spark, folder):
    question = "I still need your full_name, email, goals before I can register you."
    assert {tuple(r) for r in jobs.route_intents(spark, folder).collect()} == {(30, True, None), (31, False, question), (33, True, None), (34, True, None)}


def test_events_of_two_batches_stay(spark, folder, tmp_path):
    first = jobs.write_member_events(spark, folder, str(tmp_path)).count()
    assert jobs.write_member_events(spark, folder, str(tmp_path), batch_id=1).count() == 2 * first
    assert jobs.write_member_events(spark, folder, str(tmp_path), batch_id=1).count() == 2 * first


def test_a_single_word_is_no_name(spark):
    turns = [(1, 1, "user", "Tuesday"), (2, 1, "user", "Ada Lovelace"), (3, 1, "user", "I'm Cher")]
    got = extract_intents_by_rules(spark.createDataFrame(turns, TABLE_SCHEMAS["chat_turns"])).collect()
    assert {r.conv_id: r.full_name for r in got} == {1: None, 2: "Ada Lovelace", 3: "Cher"}


def test_invalid_ids_are_spread(spark, folder):
    """Lookups without a usable id join on a key of their own, not all on null."""
    lookups = spark.range(2000).select(F.col("id").alias("seq"), F.lit("no id").alias("raw_id"))
    loaded = load_members(spark.read.parquet(f"{folder}/member_store.parquet"), F.current_date())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parts = get_members(lookups, loaded).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(parts) > 1 and max(r["count"] for r in parts) < 1500
