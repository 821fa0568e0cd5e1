"""Request-body parsing, the API log and agent intents against plain-Python versions."""

import os

import pytest
from pyspark.sql import functions as F

from memberflow import jobs
from memberflow.sources.tables import read_commands, read_table
from tests import serial_model as M


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_parse_signup_bodies(spark, tables):
    got = {r["seq"]: (r["email"], r["full_name"], r["error_code"]) for r in
           jobs.parse_signup_bodies(spark, tables).collect()}
    api = [r for r in _rows(read_commands(spark, tables, "api_requests"))
           if r["method"] == "POST" and r["path"] == "/api/members"]
    want = {r["seq"]: M.signup_body(r["body"]) for r in api}
    assert got.keys() == want.keys()
    bad = {s: (got[s], want[s]) for s in want if got[s] != want[s]}
    assert not bad, list(bad.items())[:5]


def test_parse_onboarding_bodies(spark, tables):
    got = {r["seq"]: (r["raw_member_id"], r["goals"], r["date_of_birth"], r["error_code"]) for r in
           jobs.parse_onboarding_bodies(spark, tables).collect()}
    want = {}
    for r in _rows(read_commands(spark, tables, "api_requests")):
        m = M.ONBOARD_PATH.match(r["path"])
        if r["method"] == "POST" and m:
            goals, dob, err = M.onboarding_body(r["body"])
            want[r["seq"]] = (m.group(1), goals, dob if err in (None, "GOAL_UNKNOWN", "FIELD_REQUIRED") else None,
                              err)
    assert got.keys() == want.keys()
    bad = {s: (got[s], want[s]) for s in want if got[s] != want[s]}
    assert not bad, list(bad.items())[:5]


def test_parse_intent_messages(spark, tables):
    got = {r["seq"]: r.asDict() for r in jobs.parse_intent_messages_job(spark, tables).collect()}
    want = {r["seq"]: M.intent(r["body"]) for r in _rows(read_commands(spark, tables, "intent_messages"))}
    assert got.keys() == want.keys()
    fields = ("full_name", "email", "goals", "date_of_birth", "missing_info", "error_code")
    bad = {s: ({f: got[s][f] for f in fields}, want[s]) for s in want
           if any(got[s][f] != want[s][f] for f in fields)}
    assert not bad, list(bad.items())[:5]


def test_serve_api_requests(spark, tables):
    got = {r["seq"]: (r["route"], r["member_id"], r["error_code"], r["status"]) for r in
           jobs.serve_api_requests(spark, tables).collect()}
    want = M.serve_api(_rows(read_commands(spark, tables, "api_requests")),
                       _rows(read_table(spark, tables, "member_store")))
    assert got.keys() == want.keys()
    bad = {s: (got[s], want[s]) for s in want if got[s] != want[s]}
    assert not bad, list(bad.items())[:5]


def test_register_and_onboard_intents(spark, tables):
    got = {r["seq"]: (r["state"], r["member_id"], r["member_status"], r["error_code"]) for r in
           jobs.register_and_onboard_intents(spark, tables).collect()}
    want = M.run_intents(_rows(read_commands(spark, tables, "intent_messages")),
                         _rows(read_table(spark, tables, "member_store")))
    assert got.keys() == want.keys()
    bad = {s: (got[s], want[s]) for s in want if got[s] != want[s]}
    assert not bad, list(bad.items())[:5]


def test_json_text_is_one_whole_value(spark):
    from memberflow.sources import json_fields
    # Made-up request bodies; the last value of a repeated key counts.
    bodies = {'{"a": 1}': "1", ' {"a": 1, "a": 2} ': "2", '{"a": 12345678901234567890}': "12345678901234567890",
              '{"a": 1} trailing': None, '{"a": 1}{"a": 2}': None, '{"a": 1}, {"a": 2}': None, '{"a": 1}, "b": 2': None, "": None}
    v = json_fields.parse(F.col("body"))
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.a for r in df.select("body", json_fields.as_text(json_fields.member(v, "a")).alias("a")).collect()}
    assert got == bodies
