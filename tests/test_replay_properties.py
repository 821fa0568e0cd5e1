"""Random command logs: the set-based replay equals the serial model, however the log is partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from memberflow.plans import replay
from tests import serial_model

STORE_SCHEMA = ("id string, email string, full_name string, status string, goals string, date_of_birth date, "
                "registered_at timestamp, onboarded_at timestamp")
SIGNUP_SCHEMA = "seq long, ts timestamp, email string, full_name string"
ONBOARD_SCHEMA = "seq long, ts timestamp, member_id string, goals array<string>, date_of_birth date"

# Made-up people and values for the test: a few emails in case and spacing variants, valid and broken names.
EMAILS = ["ada@example.com", " ADA@example.com", "grace@example.org\t", "bad-address", "", None, "x@y.z",
          "İx@example.com"]
NAMES = ["Ada Lovelace", " ", None, "Grace", "x" * 121, "😀" * 61]
GOAL_SETS = [["SLEEP_BETTER"], ["MOVE_MORE", "SLEEP_BETTER", "MOVE_MORE"], [], None, ["FLY"], [None],
             ["sleep_better"], ["EAT_WELL", "BUILD_STRENGTH"]]
TS = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
DOBS = [None, dt.date(1990, 1, 1), dt.date(2026, 3, 1), dt.date(2026, 2, 28), dt.date(2030, 1, 1)]
STORED = [
    ("00000000-0000-0000-0000-000000000001", "stored@example.com", "Stored One", "REGISTERED", None, None),
    ("00000000-0000-0000-0000-000000000002", "done@example.com", "Stored Two", "ONBOARDED", "EAT_WELL", None),
    ("00000000-0000-0000-0000-000000000003", "ADA@example.com ", "Legacy", "PENDING", "", None),
]


@st.composite
def command_logs(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    seqs = draw(st.lists(st.integers(min_value=1, max_value=200), min_size=n, max_size=n, unique=True))
    signups, onboards = [], []
    for seq in seqs:
        if draw(st.booleans()):
            signups.append((seq, TS, draw(st.sampled_from(EMAILS)), draw(st.sampled_from(NAMES))))
        else:
            target = draw(st.one_of(
                st.sampled_from([s[0] for s in STORED] + ["not-a-uuid", None, "0-0-0-0-2"]),
                st.sampled_from(seqs).map(serial_model.member_id),
                st.sampled_from(seqs).map(lambda s: serial_model.member_id(s).upper())))
            onboards.append((seq, TS, target, draw(st.sampled_from(GOAL_SETS)), draw(st.sampled_from(DOBS))))
    return signups, onboards


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=command_logs(), partitions=st.integers(min_value=1, max_value=5))
def test_random_logs_match_serial_model(spark, log, partitions):
    signups, onboards = log
    ts = dt.datetime(2025, 1, 1)
    store_rows = [(i, e, n, s, g, d, ts, None) for i, e, n, s, g, d in STORED]
    store = spark.createDataFrame(store_rows, STORE_SCHEMA)
    s_df = spark.createDataFrame(signups, SIGNUP_SCHEMA).repartition(partitions)
    o_df = spark.createDataFrame(onboards, ONBOARD_SCHEMA).repartition(partitions)
    got = {r["seq"]: (r["command"], r["member_id"], r["error_code"], r["status"])
           for r in replay.replay_commands(s_df, o_df, store).outcomes.collect()}
    as_dicts = [dict(zip(("id", "email", "full_name", "status", "goals", "date_of_birth", "registered_at",
                          "onboarded_at"), r)) for r in store_rows]
    want, _ = serial_model.replay(
        [dict(zip(("seq", "ts", "email", "full_name"), r)) for r in signups],
        [dict(zip(("seq", "ts", "member_id", "goals", "date_of_birth"), r)) for r in onboards],
        as_dicts)
    assert got == want
