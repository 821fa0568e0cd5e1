"""The stored-member jobs: audit, JSON export, flat round trip, lookups and email statistics."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from memberflow import jobs
from memberflow.sources import store as S
from memberflow.sources.tables import read_commands, read_table
from tests import serial_model as M


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _stored(spark, tables):
    return [r.asDict() for r in read_table(spark, tables, "member_store").collect()]


def test_audit_member_store(spark, tables):
    rows = _stored(spark, tables)
    as_of = jobs.DEFAULT_AS_OF
    ids = Counter(r["id"] for r in rows if r["id"] is not None)
    emails = Counter(M.norm_email(r["email"]) for r in rows if r["email"] is not None)

    def profile(r):
        return r["goals"] is not None and not M.blank(r["goals"])

    def tokens(r):
        return [t.strip(M.TRIM) for t in r["goals"].split(",") if t.strip(M.TRIM) != ""]

    want = Counter()
    for r in rows:
        want["id_unique"] += r["id"] is not None and ids[r["id"]] > 1
        want["email_unique"] += r["email"] is not None and emails[M.norm_email(r["email"])] > 1
        for c in ("id", "email", "full_name", "status", "registered_at"):
            want[f"{c}_null"] += r[c] is None
        want["email_length"] += r["email"] is not None and len(r["email"]) > 320
        want["full_name_length"] += r["full_name"] is not None and len(r["full_name"]) > 120
        want["status_length"] += r["status"] is not None and len(r["status"]) > 20
        want["goals_length"] += r["goals"] is not None and len(r["goals"]) > 255
        want["status_enum"] += r["status"] not in ("REGISTERED", "ONBOARDED")
        want["id_format"] += M.canon(r["id"]) != r["id"]
        want["email_valid"] += M.email_err(r["email"]) is not None
        want["name_valid"] += M.name_err(r["full_name"]) is not None
        want["goals_valid"] += profile(r) and (any(t not in M.GOALS for t in tokens(r)) or not tokens(r))
        want["dob_past"] += profile(r) and r["date_of_birth"] is not None and r["date_of_birth"] >= as_of
    got = {r["rule"]: r["violations"] for r in jobs.audit_member_store(spark, tables).collect()}
    assert len(got) == 17
    assert got == {k: want[k] for k in got}


def test_export_member_json(spark, tables):
    loaded = {r["id"]: r.asDict() for r in jobs.member_view(spark, tables).collect()}
    docs = {r["id"]: r["json"] for r in jobs.export_member_json(spark, tables).collect()}
    assert docs.keys() == loaded.keys()

    def instant(ts):
        if ts is None:
            return None
        text = ts.strftime("%Y-%m-%dT%H:%M:%S")
        if ts.microsecond:
            text += f".{ts.microsecond // 1000:03d}" if ts.microsecond % 1000 == 0 else f".{ts.microsecond:06d}"
        return text + "Z"

    for mid, doc in docs.items():
        parsed = json.loads(doc)
        m = loaded[mid]
        assert list(parsed) == ["id", "email", "fullName", "status", "goals", "dateOfBirth", "registeredAt",
                                "onboardedAt"]
        assert parsed == {
            "id": m["id"], "email": m["email"], "fullName": m["full_name"], "status": m["status"],
            "goals": m["goals"], "dateOfBirth": m["date_of_birth"].isoformat() if m["date_of_birth"] else None,
            "registeredAt": instant(m["registered_at"]), "onboardedAt": instant(m["onboarded_at"])}
        assert doc == json.dumps(parsed, separators=(",", ":"), ensure_ascii=False)


def test_store_members_flat_round_trip(spark, tables):
    written = jobs.store_members_flat(spark, tables)
    again = S.load_members(written, F.lit(jobs.DEFAULT_AS_OF))
    assert again.filter(F.col("problem").isNotNull()).count() == 0
    view = jobs.member_view(spark, tables)
    cols = view.columns
    assert again.drop("problem").select(*cols).exceptAll(view).count() == 0
    assert view.exceptAll(again.drop("problem").select(*cols)).count() == 0


def test_get_members_by_id(spark, tables):
    loaded = {r["id"]: r.asDict() for r in jobs.load_member_store(spark, tables).collect()}
    api = [r.asDict() for r in read_commands(spark, tables, "api_requests").collect()]
    want = {}
    for r in api:
        m = M.GET_PATH.match(r["path"])
        if r["method"] != "GET" or not m:
            continue
        c = M.canon(m.group(1))
        row = loaded.get(c) if c else None
        if c is None:
            want[r["seq"]] = (None, "ID_INVALID", 400, None)
        elif row is None:
            want[r["seq"]] = (c, "MEMBER_NOT_FOUND", 404, None)
        elif row["problem"]:
            want[r["seq"]] = (c, row["problem"], 500, None)
        else:
            want[r["seq"]] = (c, None, 200, row["email"])
    got = {r["seq"]: (r["member_id"], r["error_code"], r["http_status"], r["email"])
           for r in jobs.get_members_by_id(spark, tables).collect()}
    assert got == want


def test_email_statistics(spark, tables):
    valid = [r for r in jobs.clean_signup_emails(spark, tables).collect() if r["error_code"] is None]
    counts = Counter(r["email_norm"] for r in valid)
    n = len(valid)
    est = jobs.approx_distinct_signup_emails(spark, tables).collect()[0]["distinct_emails"]
    assert abs(est - len(counts)) <= 0.05 * len(counts)
    top = {r["email_norm"]: r["requests"] for r in jobs.approx_top_signup_emails(spark, tables).collect()}
    for email, c in counts.items():
        if c >= 0.01 * n:
            assert email in top
        if c < 0.005 * n:
            assert email not in top
    for email, c in top.items():
        assert abs(c - counts[email]) <= 0.05 * counts[email]
    hot = [(r["rank"], r["email_norm"], r["requests"]) for r in jobs.hot_signup_emails(spark, tables).collect()]
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert sorted(hot) == [(i + 1, e, c) for i, (e, c) in enumerate(want)]


def test_heavy_hitters(spark):
    from memberflow.operators.sketches import heavy_hitters
    # A made-up key column: one key holds a third of the rows, the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"k{i % 2000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string").repartition(7)
    got = {r["k"]: r["requests"] for r in heavy_hitters(df, "k", min_share=0.05).collect()}
    assert got == {"hot": 3000}


def test_utc_dates_do_not_depend_on_session_zone(spark):
    from memberflow.functions.members import utc_date
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert df.select(utc_date(F.col("ts"))).collect()[0][0] == dt.date(2026, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
