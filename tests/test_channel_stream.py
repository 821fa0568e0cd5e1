"""Requests of all channels arriving in any order, against the service that gets them in theirs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from memberflow.schemas import MEMBER_COLUMNS, TABLE_SCHEMAS
from memberflow.plans import channels as C
from memberflow.sources.tables import read_table
from memberflow.streaming.channels import ChannelState, stream_all_channels
from tests.compare import norm
from tests.serial_model import all_channels, member_id

TABLES = (C.SIGNUPS, C.ONBOARDS, C.API, C.INTENTS)


def event_rows(rows):
    return Counter((seq, kind, member, email, goals and tuple(goals), norm(ts)) for seq, kind, member, email, goals, ts in rows)


def same(state, parts, stored):
    """The state equals a service that got the same requests in order."""
    want, service = all_channels(*parts, stored)
    got = state.outcomes().collect()
    assert len(got) == len(want) and {r.seq: (r.source, r.member_id, r.error_code) for r in got} == want
    assert event_rows(tuple(r) for r in state.events().collect()) == event_rows(service.events)
    columns = lambda rows: Counter(tuple(norm(r[c]) for c in MEMBER_COLUMNS) for r in rows)
    assert columns(state.members().collect()) == columns(service.member_rows())


def test_late_requests_put_earlier_outcomes_right(spark, hard_tables, tmp_path):
    """Requests around a few busy emails and members, dealt to batches at random, some in two of them."""
    r = random.Random(6)
    stored = [row.asDict() for row in read_table(spark, hard_tables, "member_store").limit(60).collect()]
    tables = [list({row.seq: row.asDict() for row in read_table(spark, hard_tables, name).limit(150).collect()}.values()) for name in TABLES]
    signups, onboards = tables[:2]
    for row in signups[::2]:
        row["email"] = f"busy{r.randrange(5)}@a.example"
    for row, signup in zip(onboards, signups):
        row["member_id"] = member_id(signup["seq"])
    store = spark.createDataFrame([tuple(s[c] for c in MEMBER_COLUMNS) for s in stored], TABLE_SCHEMAS["member_store"])
    state, received = ChannelState(spark, str(tmp_path), store, buckets=3), [[] for _ in TABLES]
    dealt = [[r.randrange(3) for _ in table] for table in tables]
    for batch in range(3):
        new = [[row for row, at in zip(table, where) if at == batch or at == batch - 1 and row["seq"] % 9 == 0] for table, where in zip(tables, dealt)]
        state.apply(C.Requests(*(spark.createDataFrame([tuple(row[f] for f in TABLE_SCHEMAS[n].fieldNames()) for row in rows], TABLE_SCHEMAS[n])
                                 for n, rows in zip(TABLES, new))))
        received = [old + rows for old, rows in zip(received, new)]
        same(state, received, stored)


def test_stream_equals_the_service_after_a_stop(spark, small, tmp_path):
    """The tables arrive as several files; the second half comes after a restart."""
    for name in ("member_store", "goal_catalog"):
        read_table(spark, small, name).write.parquet(f"{tmp_path}/in/{name}.parquet")
    for half in (1, 0):
        for name in TABLES:
            rows = read_table(spark, small, name).filter(F.pmod(F.hash("seq"), F.lit(2)) == half)
            rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/{name}.parquet")
        out = stream_all_channels(spark, f"{tmp_path}/in", f"{tmp_path}/work", buckets=4)
    want, _ = all_channels(*([r.asDict() for r in read_table(spark, small, n).collect()] for n in (*TABLES, "member_store")))
    assert {r.seq: (r.source, r.member_id, r.error_code) for r in out.collect()} == want


def test_each_request_is_written_once(spark, small, tmp_path):
    """One row holds a request and what came of it, so a micro-batch writes no more rows than it has requests."""
    state = ChannelState(spark, str(tmp_path), read_table(spark, small, "member_store"), buckets=2)
    state.apply(C.read_requests(spark, small))
    written = [spark.read.parquet(str(table)) for table in tmp_path.iterdir()]
    assert sum(rows.count() for rows in written if "seq" in rows.columns) == state.outcomes().count() > 0
