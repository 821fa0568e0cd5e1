"""Member-table sinks and sources: JDBC (embedded Derby, in this process), CSV and the event log."""

import uuid

import pytest
from pyspark.sql import functions as F

from memberflow import jobs
from memberflow.plans import replay
from memberflow.session import new_work_dir
from memberflow.sources import events as event_log
from memberflow.sources import store as S
from memberflow.sources.tables import read_commands, read_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_jdbc_round_trip(spark, small):
    members = S.to_flat(S.clean_members(jobs.load_member_store(spark, small)))
    url = f"jdbc:derby:memory:members{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    S.write_members_jdbc(members, url, "MEMBER", props, mode="overwrite")
    back = S.read_members_jdbc(spark, url, "MEMBER", props)
    _same(back, members)
    again = S.load_members(back, F.lit(jobs.DEFAULT_AS_OF))
    assert again.filter(F.col("problem").isNotNull()).count() == 0


def test_csv_round_trip(spark, small):
    members = S.to_flat(S.clean_members(jobs.load_member_store(spark, small)))
    path = f"{new_work_dir(spark, 'test-csv')}/members"
    S.write_members_flat(members, path, fmt="csv")
    _same(S.read_member_store(spark, path, fmt="csv"), members)


def test_corrupt_rows_never_fail_the_scan(spark):
    # Made-up stored rows with the problems a loader must set aside.
    rows = [
        ("00000000-0000-0000-0000-000000000001", "a@b.co", "Ok", "REGISTERED", None, None),
        ("00000000-0000-0000-0000-000000000002", "a2@b.co", "Fly", "ONBOARDED", "FLY", None),
        ("00000000-0000-0000-0000-000000000003", "a3@b.co", "Comma", "ONBOARDED", ",", None),
        ("00000000-0000-0000-0000-000000000004", "a4@b.co", "Blank goals", "ONBOARDED", "  ", None),
        ("{00000000-0000-0000-0000-000000000005}", "a5@b.co", "Braces", "REGISTERED", None, None),
        ("00000000-0000-0000-0000-000000000006", "not-an-email", "Bad", "REGISTERED", None, None),
        ("00000000-0000-0000-0000-000000000007", "a7@b.co", " ", "REGISTERED", None, None),
        ("00000000-0000-0000-0000-000000000008", "a8@b.co", "Odd", "Registered", None, None),
        ("00000000-0000-0000-0000-000000000009", "a9@b.co", "Reversed", "ONBOARDED", " EAT_WELL,,SLEEP_BETTER ",
         None),
    ]
    import datetime as dt
    ts = dt.datetime(2025, 1, 1)
    store = spark.createDataFrame([(*r, ts, None) for r in rows],
                                  "id string, email string, full_name string, status string, goals string, "
                                  "date_of_birth date, registered_at timestamp, onboarded_at timestamp")
    got = {r["id"][-1]: (r["problem"], r["goals"]) for r in
           S.load_members(store, F.lit(dt.date(2026, 1, 1))).collect()}
    assert got["1"] == (None, [])
    assert got["2"][0] == "GOAL_UNKNOWN"
    assert got["3"][0] == "GOALS_EMPTY"
    assert got["4"] == (None, [])
    assert got["}"][0] == "ID_INVALID"
    assert got["6"][0] == "EMAIL_INVALID"
    assert got["7"][0] == "NAME_BLANK"
    assert got["8"][0] == "STATUS_UNKNOWN"
    assert got["9"] == (None, ["SLEEP_BETTER", "EAT_WELL"])


def test_event_log_rewrites_are_idempotent(spark, small):
    signups = read_commands(spark, small, "signup_requests")
    onboards = read_commands(spark, small, "onboarding_requests")
    store = read_table(spark, small, "member_store")
    events = replay.replay_commands(signups, onboards, store).events
    path = f"{new_work_dir(spark, 'test-events')}/events"
    event_log.write_events(events, path, batch_id=0)
    event_log.write_events(events, path, batch_id=0)
    _same(event_log.read_events(spark, path), events)
    event_log.write_events(events.limit(3), path, batch_id=1)
    assert event_log.read_events(spark, path).count() == events.count() + 3
    one_type = events.filter(events.event_type == events.first()["event_type"])
    event_log.write_events(one_type, path, batch_id=0)
    assert event_log.read_events(spark, path).count() == one_type.count() + 3


def test_merge_command_log_rejects_shared_seq(spark, small):
    from memberflow.operators.ranking import merged_command_log
    root = new_work_dir(spark, "test-shared-seq")
    for name in ("signup_requests", "onboarding_requests", "api_requests", "intent_messages"):
        read_table(spark, small, name).write.parquet(f"{root}/{name}.parquet")
    taken = read_table(spark, small, "signup_requests").select("seq", "ts").limit(1).collect()[0]
    # A made-up intent message reusing a sign-up's seq.
    clash = spark.createDataFrame([(taken["seq"], taken["ts"], "task-x", "{}")],
                                  "seq long, ts timestamp, task_id string, body string")
    clash.write.mode("append").parquet(f"{root}/intent_messages.parquet")
    with pytest.raises(Exception, match="appears in both"):
        merged_command_log(spark, root).collect()


def test_batch_jobs_write_members_events_and_quarantine(spark, small):
    store = read_table(spark, small, "member_store")
    out = new_work_dir(spark, "test-register-batch")
    outcomes = jobs.register_batch(spark, small, out_dir=out)
    accepted = outcomes.filter(F.col("error_code").isNull())
    members = spark.read.parquet(f"{out}/members")
    assert members.count() == store.count() + accepted.count()
    assert members.filter(F.col("status") == "REGISTERED").join(accepted.select(F.col("member_id").alias("id")),
                                                                "id").count() == accepted.count()
    events = event_log.read_events(spark, f"{out}/events")
    assert events.count() == accepted.count()
    assert set(r[0] for r in events.select("event_type").distinct().collect()) <= {"MemberRegistered"}

    out = new_work_dir(spark, "test-onboard-batch")
    onboarded = jobs.onboard_batch(spark, small, out_dir=out).filter(F.col("error_code").isNull())
    members = spark.read.parquet(f"{out}/members")
    assert members.count() == store.count()
    changed = members.join(onboarded.select(F.col("member_id").alias("id"), F.col("goals").alias("g")), "id")
    assert changed.count() == onboarded.count()
    assert changed.filter((F.col("status") != "ONBOARDED") | (F.col("goals") != F.array_join("g", ","))).count() == 0
    assert event_log.read_events(spark, f"{out}/events").count() == onboarded.count()

    out = new_work_dir(spark, "test-load")
    loaded = jobs.load_member_store(spark, small, out_dir=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == loaded.filter(F.col("problem").isNotNull()).count() > 0


def test_positions_equal_sorted_ranks(spark):
    import random
    from memberflow.operators.ranking import with_positions
    keys = random.Random(7).sample(range(10**9), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "seq long").repartition(5)
    got = {r["seq"]: r["position"] for r in
           with_positions(spark, df, "seq", new_work_dir(spark, "test-positions"), partitions=7).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
