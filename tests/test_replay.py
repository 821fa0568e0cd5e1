"""The set-based replay against a one-request-at-a-time model."""

import pytest
from pyspark.sql import functions as F

from memberflow.plans import replay
from memberflow.sources.tables import read_commands, read_table
from tests import serial_model


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_replay_matches_serial_model(spark, request, which):
    tables = request.getfixturevalue(which)
    signups = read_commands(spark, tables, "signup_requests")
    onboards = read_commands(spark, tables, "onboarding_requests")
    store = read_table(spark, tables, "member_store")
    expected, service = serial_model.replay(_rows(signups), _rows(onboards), _rows(store))

    result = replay.replay_commands(signups, onboards, store)
    got = {r["seq"]: (r["command"], r["member_id"], r["error_code"], r["status"])
           for r in result.outcomes.collect()}
    assert len(got) == result.outcomes.count()
    mismatched = {s: (got.get(s), e) for s, e in expected.items() if got.get(s) != e}
    assert not mismatched, list(mismatched.items())[:10]
    assert set(got) == set(expected)

    events = {(r["seq"], r["event_type"], r["member_id"], r["email"],
               tuple(r["goals"]) if r["goals"] is not None else None) for r in result.events.collect()}
    model_events = {(e[0], e[1], e[2], e[3], tuple(e[4]) if e[4] is not None else None) for e in service.events}
    assert events == model_events

    members = {r["id"]: r.asDict() for r in result.members.collect()}
    model_members = {r["id"]: r for r in service.member_rows()}
    assert members.keys() == model_members.keys()
    for mid, row in model_members.items():
        assert members[mid] == row, mid


def test_duplicate_email_and_case(spark):
    import datetime as dt
    ts = dt.datetime(2026, 7, 9, 10, 0, 0)
    signups = spark.createDataFrame([
        (1, ts, "grace@example.com", "Grace Hopper"),
        (2, ts, "  GRACE@Example.COM\t", "Grace H"),
        (3, ts, "not-an-email", "Alan Turing"),
        (4, ts, "a@b..c", "Dots"),
        (5, ts, "bad@", " "),
        (6, ts, "late@example.com", ""),
        (7, ts, "late@example.com", "Late Person"),
        (8, ts, "x@y.z", "😀" * 60),
        (9, ts, "x2@y.z", "😀" * 61),
    ], "seq long, ts timestamp, email string, full_name string")
    store = spark.createDataFrame([], "id string, email string, full_name string, status string, goals string, "
                                      "date_of_birth date, registered_at timestamp, onboarded_at timestamp")
    out = {r["seq"]: r["error_code"] for r in replay.register_batch(signups, store).collect()}
    assert out == {1: None, 2: "EMAIL_TAKEN", 3: "EMAIL_INVALID", 4: None, 5: "EMAIL_INVALID",
                   6: "NAME_BLANK", 7: None, 8: None, 9: "NAME_TOO_LONG"}


def test_onboarding_rules(spark):
    import datetime as dt
    ts = dt.datetime(2026, 7, 9, 10, 0, 0)
    signups = spark.createDataFrame([(10, ts, "ada@example.com", "Ada Lovelace")],
                                    "seq long, ts timestamp, email string, full_name string")
    ada = serial_model.member_id(10)
    onboards = spark.createDataFrame([
        (5, ts, ada, ["SLEEP_BETTER"], None),                       # before the sign-up
        (11, ts, ada, [], None),                                    # no goals
        (12, ts, ada.upper(), ["MOVE_MORE", "SLEEP_BETTER", "MOVE_MORE"], dt.date(2026, 7, 9)),  # born today
        (13, ts, ada, ["MOVE_MORE", "SLEEP_BETTER", "MOVE_MORE"], dt.date(2026, 7, 8)),
        (14, ts, ada, ["EAT_WELL"], None),
        (15, ts, "not-a-uuid", ["FLY"], None),
        (16, ts, "not-a-uuid", ["EAT_WELL"], None),
        (17, ts, ada, [], None),                                     # empty goals after onboarding: 400
    ], "seq long, ts timestamp, member_id string, goals array<string>, date_of_birth date")
    store = spark.createDataFrame([], "id string, email string, full_name string, status string, goals string, "
                                      "date_of_birth date, registered_at timestamp, onboarded_at timestamp")
    res = replay.replay_commands(signups, onboards, store)
    out = {r["seq"]: (r["error_code"], r["status"]) for r in res.outcomes.collect()}
    assert out == {10: (None, 201), 5: ("MEMBER_NOT_FOUND", 404), 11: ("GOALS_EMPTY", 400),
                   12: ("DOB_NOT_PAST", 400), 13: (None, 200), 14: ("ALREADY_ONBOARDED", 409),
                   15: ("GOAL_UNKNOWN", 400), 16: ("ID_INVALID", 400), 17: ("GOALS_EMPTY", 400)}
    member = res.members.filter(F.col("id") == ada).collect()[0]
    assert member["status"] == "ONBOARDED"
    assert member["goals"] == "SLEEP_BETTER,MOVE_MORE"
    assert member["date_of_birth"] == dt.date(2026, 7, 8)
