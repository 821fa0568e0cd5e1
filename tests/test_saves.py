"""The history behind member saves, and neighbours in long sequences, against plain loops in save order."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from memberflow import jobs, save_jobs
from memberflow.operators.audit import audit_store
from memberflow.operators.sequences import block_of, with_neighbour, with_sum_before
from memberflow.plans import saves as P
from memberflow.schemas import MEMBER_COLUMNS
from memberflow.sources.events import read_log
from memberflow.sources.published import TableSet
from memberflow.sources.tables import read_table
from tests.compare import norm
from tests.serial_model import Service, norm_email, stored_problem, trim, utc_date


def in_order(spark, folder):
    """The stored rows by id, and the distinct saves in order."""
    store = {r.id: r.asDict() for r in read_table(spark, folder, "member_store").collect()}
    saves = {r.save_seq: r.asDict() for r in read_table(spark, folder, "member_saves").collect()}
    return store, [saves[s] for s in sorted(saves)]


def test_neighbours_and_running_totals(spark):
    """A third of all rows has one key, a few have none."""
    r = random.Random(1)
    rows = [(r.choice(["hot", "hot", None, *"abcdefgh"]), i * 3 + 7, r.randint(-5, 5)) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, at long, n int").repartition(5)
    for blocks in (1, 13, 10_000):
        block = block_of("at", df, blocks)
        out = with_neighbour(with_neighbour(df, "key", "at", ["at"], "after", block), "key", "at", ["n"], "before", block, following=False)
        got = {x.at: (x.after and x.after.at, x.before and x.before.n) for x in out.collect()}
        sums = {x.at: x.total for x in with_sum_before(df.filter("key is not null"), "key", "at", "n", "total", block).collect()}
        for key, at, _ in rows:
            same = [x for x in rows if x[0] == key and key is not None]
            assert got[at] == (min((x[1] for x in same if x[1] > at), default=None), max(((x[1], x[2]) for x in same if x[1] < at), default=(0, None))[1])
            assert key is None or sums[at] == sum(x[2] for x in same if x[1] < at)
    largest = df.groupBy("key", block_of("at", df, 13)).count().agg(F.max("count")).first()[0]
    assert largest < 30
    assert with_neighbour(df.limit(0), "key", "at", ["n"], "x", block_of("at", df.limit(0))).count() == 0


def test_retry_intervals(spark, hard_tables):
    got = {r.seq: tuple(r)[1:] for r in jobs.signup_retry_intervals(spark, hard_tables).collect()}
    service = Service([r.asDict() for r in read_table(spark, hard_tables, "member_store").collect()])
    signups = {r.seq: r for r in read_table(spark, hard_tables, "signup_requests").collect()}
    want, last = {}, {}
    for seq in sorted(signups):
        r = signups[seq]
        _, code = service.register(seq, r.ts, r.email, r.full_name)
        if code == "EMAIL_BLANK":
            continue
        email = norm_email(r.email)
        if email in last:
            before = last[email]
            want[before] = (*want[before][:2], seq, (r.ts - signups[before].ts) // dt.timedelta(microseconds=1))
        want[seq], last[email] = (email, code, None, None), seq
    assert got == {seq: row for seq, row in want.items() if row[1]}


def test_member_history(spark, hard_tables, tmp_path):
    store, saves = in_order(spark, hard_tables)
    versions = {i: [(tuple(norm(r[c]) for c in MEMBER_COLUMNS), None, None)] for i, r in store.items()}
    for s in saves:
        row, of = tuple(norm(s[c]) for c in MEMBER_COLUMNS), versions.setdefault(s["id"], [])
        if not of or of[-1][0] != row:
            of.append((row, s["save_seq"], norm(s["saved_at"])))
    want = {(i, n): (row, seq, at, of[n][1] if n < len(of) else None) for i, of in versions.items() for n, (row, seq, at) in enumerate(of, 1)}
    got = save_jobs.member_history(spark, hard_tables, str(tmp_path)).collect()
    assert len(got) == len(want)
    assert {(r.id, r.version): (tuple(norm(r[c]) for c in MEMBER_COLUMNS), r.from_seq, norm(r.saved_at), r.until_seq) for r in got} == want


def plain_events(spark, hard_tables):
    store, saves = in_order(spark, hard_tables)
    out = {}
    for s in saves:
        p = store.get(s["id"])
        problem, goals = stored_problem(s, utc_date(norm(s["saved_at"])))
        email = norm_email(s["email"])
        if problem is None and p is None:
            if s["status"] != "REGISTERED" or any(s[c] is not None for c in ("goals", "date_of_birth", "onboarded_at")):
                problem = "NOT_NEW"
            elif any(norm_email(o["email"]) == email for o in store.values()):
                problem = "EMAIL_TAKEN"
        elif problem is None:
            if (email, trim(s["full_name"]), s["registered_at"]) != (norm_email(p["email"]), trim(p["full_name"]), p["registered_at"]):
                problem = "IDENTITY_CHANGED"
            elif p["status"] == "ONBOARDED":
                problem = "ALREADY_ONBOARDED"
            elif s["status"] != "ONBOARDED" or not goals or s["onboarded_at"] is None:
                problem = "NOT_ONBOARDED"
        event = None if problem else "MemberOnboarded" if p else "MemberRegistered"
        out[s["save_seq"]] = (s["id"], problem, event, email if event == "MemberRegistered" else None,
                              tuple(goals) if event == "MemberOnboarded" else None,
                              norm(s["onboarded_at" if p else "registered_at"]) if event else None)
        store[s["id"]] = s
    return out


def test_events_behind_saves(spark, hard_tables, tmp_path):
    want = plain_events(spark, hard_tables)
    got = save_jobs.member_events_from_saves(spark, hard_tables, str(tmp_path)).collect()
    assert {r.save_seq: (r.id, r.problem, r.event_type, r.email, r.goals and tuple(r.goals), norm(r.occurred_at)) for r in got} == want
    assert len(got) == len(want)
    assert read_log(TableSet(spark, str(tmp_path))).count() == sum(e is not None for _, _, e, *_ in want.values())


def made_up_saves():
    """Members who take over, give up and share emails."""
    r = random.Random(2)
    at = lambda i: dt.datetime(2026, 1, 1) + dt.timedelta(hours=5 * i - (60 if r.random() < 0.1 else 0))
    row = lambda i: (f"{i:08x}-0000-0000-0000-000000000000", f"m{r.randrange(6)}@a.example", "N", r.choice(["REGISTERED", "x"]), r.choice([None, "FLY", "EAT_WELL"]),
                     dt.date(2026, 1, r.randint(1, 28)), dt.datetime(2025, 1, 1), None)
    return [row(i) for i in range(4)], [(s, at(s), *row(r.choice([1, 1, 1, *range(12)]))) for s in range(1, 90)]


def test_emails_held_for_a_time(spark):
    """A new member's email is taken only while another row holds it."""
    stored, saves = made_up_saves()
    store = spark.createDataFrame(stored, spark.createDataFrame([], "id string, email string, full_name string, status string, goals string, "
                                  "date_of_birth date, registered_at timestamp, onboarded_at timestamp").schema)
    feed = [(s, at, i, email, "N", "REGISTERED", None, None, reg, None) for s, at, i, email, _, _, _, _, reg, _ in saves]
    df = spark.createDataFrame(feed, "save_seq long, saved_at timestamp, id string, email string, full_name string, status string, goals string, "
                               "date_of_birth date, registered_at timestamp, onboarded_at timestamp")
    held, want = {r[0]: r[1] for r in stored}, {}
    for s, _, i, email, *_ in feed:
        if i not in held:
            want[s] = "EMAIL_TAKEN" if email in held.values() else None
        held[i] = email
    got = {r.save_seq: r.problem for r in P.events_behind_saves(store, df, blocks=7).collect()}
    assert {s: got[s] for s in want} == want and set(want.values()) == {"EMAIL_TAKEN", None}


def test_daily_audit_equals_an_audit_of_each_day(spark, hard_tables):
    store, saves = in_order(spark, hard_tables)
    got = defaultdict(dict)
    for r in save_jobs.daily_store_audit(spark, hard_tables).collect():
        assert r.rule not in got[r.day]
        got[r.day][r.rule] = r.violations
    days = sorted({utc_date(norm(s["saved_at"])) for s in saves})
    assert sorted(got) == days
    for day in random.Random(3).sample(days, min(4, len(days))) + days[-1:]:
        table = dict(store)
        table.update({s["id"]: s for s in saves if utc_date(norm(s["saved_at"])) <= day})
        rows = [tuple(r[c] for c in MEMBER_COLUMNS) for r in table.values()]
        df = spark.createDataFrame(rows, read_table(spark, hard_tables, "member_store").schema)
        assert got[day] == {r.rule: r.violations for r in audit_store(df, F.lit(day)).collect()}
