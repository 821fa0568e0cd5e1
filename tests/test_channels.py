"""All channels on one member table, against a service that handles one request at a time."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from memberflow import channel_jobs as J
from memberflow import jobs
from memberflow.plans import channels as C
from memberflow.plans import replay as R
from memberflow.sources.events import read_log
from memberflow.sources.published import TableSet
from memberflow.sources.tables import read_table
from tests.compare import norm
from tests.serial_model import GOALS, Service, all_channels, intent, iso_date, norm_email, serve_requests, utc_date

TABLES = ("signup_requests", "onboarding_requests", "api_requests", "intent_messages")


def rows(spark, folder, name):
    return [r.asDict() for r in read_table(spark, folder, name).collect()]


@pytest.fixture(scope="module")
def served(spark, hard_tables):
    """A folder of tables, the outcomes and the service of the plain model, and its requests by seq."""
    folder = hard_tables
    tables = [rows(spark, folder, name) for name in TABLES]
    stored = rows(spark, folder, "member_store")
    out, service = all_channels(*tables, stored)
    return folder, out, service, {r["seq"]: r for table in tables for r in table}, {r["id"]: r for r in stored}


@pytest.fixture(scope="module")
def published(served, spark, tmp_path_factory):
    return J.run_all_channels(spark, served[0], str(tmp_path_factory.mktemp("all")))


def event_rows(df):
    return Counter((r.seq, r.event_type, r.member_id, r.email, r.goals and tuple(r.goals), norm(r.occurred_at)) for r in df.collect())


def plain_events(service):
    return Counter((seq, kind, member, email, goals and tuple(goals), norm(ts)) for seq, kind, member, email, goals, ts in service.events)


def test_outcomes_members_and_events(served, published):
    _, out, service, _, _ = served
    assert {r.seq: (r.source, r.member_id, r.error_code) for r in published.read("outcomes", J.OUTCOMES).collect()} == out
    columns = ["id", "email", "full_name", "status", "goals", "date_of_birth", "registered_at", "onboarded_at"]
    assert (Counter(tuple(norm(r[c]) for c in columns) for r in J.read_members(published).collect())
            == Counter(tuple(norm(r[c]) for c in columns) for r in service.member_rows()))
    assert event_rows(read_log(published)) == plain_events(service)


def test_event_log_is_the_same_for_any_cut_and_repeated_batch(served, spark, tmp_path):
    folder, _, service, _, _ = served
    for k in (1, 3):
        out = f"{tmp_path}/{k}"
        assert event_rows(J.accumulate_member_events(spark, folder, k, out)) == plain_events(service)
    log = TableSet(spark, out)
    low, high = sorted((r.lo, r.hi) for r in spark.read.parquet(f"{out}/ranges").collect())[1]
    J.add_event_batch(log, folder, 1, low, high)
    assert len(log.parts("events")) == 3 and event_rows(read_log(log)) == plain_events(service)
    assert event_rows(J.accumulate_member_events(spark, folder, 5, out)) == plain_events(service)


def test_second_run_adds_no_event(served, published, spark):
    before = event_rows(read_log(published))
    J.run_all_channels(spark, served[0], published.root)
    assert len(published.parts("events")) == 2 and event_rows(read_log(published)) == before


def test_reused_id_stops_the_job_before_anything_shows(spark, small, tmp_path):
    """A stored member gets the id that the first accepted sign-up will create."""
    for name in (*TABLES, "goal_catalog"):
        read_table(spark, small, name).write.parquet(f"{tmp_path}/in/{name}.parquet")
    store = read_table(spark, small, "member_store")
    new = C.accepted(J.all_channel_ledger(spark, small), "register").first()
    clash = store.limit(1).withColumns({"id": F.lit(new.member_id), "email": F.lit("other@example.org")})
    store.unionByName(clash).write.parquet(f"{tmp_path}/in/member_store.parquet")
    with pytest.raises(C.ReusedMemberId):
        J.run_all_channels(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    tables = TableSet(spark, f"{tmp_path}/out")
    assert not tables.parts("members") and not tables.parts("events") and tables.read("outcomes", J.OUTCOMES).count() == 0


def test_members_by_channel(served, spark):
    folder, out, service, _, stored = served
    onboarded = {member: out[seq][0] for seq, kind, member, *_ in service.events if kind == "MemberOnboarded"}
    registered = {member: out[seq][0] for seq, kind, member, *_ in service.events if kind == "MemberRegistered"}
    want = Counter(("member_store", "member_store" if r["status"] == "ONBOARDED" else onboarded.get(i, "none")) for i, r in stored.items())
    want += Counter((source, onboarded.get(i, "none")) for i, source in registered.items())
    assert {(r.registered_in, r.onboarded_in): r.members for r in J.members_by_channel(spark, folder).collect()} == want


def test_onboarding_cohorts(served, spark):
    folder, _, service, _, _ = served
    monday = lambda ts: utc_date(norm(ts)) - dt.timedelta(days=utc_date(norm(ts)).weekday())
    onboarded = {member: monday(ts) for _, kind, member, *_, ts in service.events if kind == "MemberOnboarded"}
    cohorts = defaultdict(Counter)
    for _, kind, member, *_, ts in service.events:
        if kind == "MemberRegistered":
            cohorts[monday(ts)][onboarded.get(member)] += 1
    want = {(w, o): (n, None if o is None else round(sum(m for p, m in c.items() if p and p <= o) / c.total(), 9))
            for w, c in cohorts.items() for o, n in c.items()}
    assert {(r.registered_week, r.onboarded_week): (r.members, r.share_so_far and round(r.share_so_far, 9))
            for r in J.onboarding_cohorts(spark, folder).collect()} == want


def test_member_timeline(served, spark):
    folder, out, service, requests, stored = served
    registered = {member: seq for seq, kind, member, *_ in service.events if kind == "MemberRegistered"}
    onboarded = {member: seq for seq, kind, member, *_ in service.events if kind == "MemberOnboarded"}
    holders = defaultdict(list)
    for member, r in service.members.items():
        holders[norm_email(r["row"]["email"])].append(member)

    def given_email(source, r):
        return norm_email(r["email"] if source == "signup_requests" else json.loads(r["body"])["email"])
    want = set()
    for seq, (source, member, code) in out.items():
        for m in holders[given_email(source, requests[seq])] if code == "EMAIL_TAKEN" else [member]:
            if m in service.members:
                status = (None if registered.get(m, -1) > seq else "ONBOARDED" if onboarded.get(m, 1 << 60) <= seq
                          else stored[m]["status"] if m in stored else "REGISTERED")
                want.add((m, seq, source, code, status))
    got = J.member_timeline(spark, folder).collect()
    assert {(r.member_id, r.seq, r.source, r.error_code, r.status) for r in got} == want and len(got) == len(want)
    assert {(r.source, r.request) for r in got} <= {("signup_requests", "register"), ("onboarding_requests", "onboard"), ("intent_messages", "intent"),
                                                    *(("api_requests", x) for x in ("register", "onboard", "get"))}


def test_stranded_members_are_repaired(served, spark, tmp_path):
    folder, out, service, requests, _ = served
    onboarded = {member for _, kind, member, *_ in service.events if kind == "MemberOnboarded"}
    want = {}
    for seq, kind, member, email, *_ in service.events:
        if kind == "MemberRegistered" and out[seq][0] == "intent_messages" and member not in onboarded:
            want[member] = (seq, None)
            for later in sorted(s for s, (source, _, code) in out.items() if s > seq and source == "intent_messages" and code == "EMAIL_TAKEN"):
                p, ts = intent(requests[later]["body"]), requests[later]["ts"]
                born = iso_date(p["date_of_birth"])
                if (norm_email(p["email"]) == email and all(g in GOALS for g in p["goals"])
                        and (p["date_of_birth"] in (None, "") or born and born < utc_date(ts))):
                    want[member] = (seq, later)
                    break
    for _ in range(2):
        got = J.recover_stranded_members(spark, folder, str(tmp_path)).collect()
        assert {r.member_id: (r.registered_seq, r.repair_seq) for r in got} == want
        tables = TableSet(spark, str(tmp_path))
        repaired = {m for m, (_, repair) in want.items() if repair}
        members = {r.id: r for r in J.read_members(tables).collect()}
        assert all(members[m].status == "ONBOARDED" and members[m].onboarded_at for m in repaired)
        assert all(members[m].status == "REGISTERED" for m in want if m not in repaired)
        assert read_log(tables).count() == len(service.events) + len(repaired)


def test_plan_stays_in_the_jvm(spark, small):
    keys = R.stored_member_keys(read_table(spark, small, "member_store"))
    plan = C.channel_ledger(C.read_requests(spark, small), keys)._jdf.queryExecution().executedPlan().toString()
    assert not any(x in plan for x in ("Python", "Cartesian", "NestedLoop", "Window"))


def test_gets_after_onboarding(served, spark):
    """Each get of a member whom an earlier request onboarded shows what that request gave."""
    folder, _, _, requests, stored = served
    api = [r for r in requests.values() if "path" in r]
    service, shown, want = Service(stored.values()), {}, set()
    for r in sorted(api, key=lambda r: r["seq"]):
        route, member, code, _ = serve_requests(service, [r])[r["seq"]]
        if route == "onboard" and code is None:
            row = service.members[member]["row"]
            shown[member] = (r["seq"], "ONBOARDED", tuple(row["goals"].split(",")), row["date_of_birth"], norm(r["ts"]))
        elif route == "get" and code is None and member in shown:
            want.add((r["seq"], member, *shown[member]))
    assert {tuple(map(norm, r)) for r in jobs.api_get_after_onboarding(spark, folder).collect()} == want and want


def test_api_events_are_of_registrations_and_onboardings(served, spark, tmp_path):
    folder, _, _, requests, stored = served
    service = Service(stored.values())
    serve_requests(service, [r for r in requests.values() if "path" in r])
    assert event_rows(jobs.run_api_log(spark, folder, str(tmp_path))["events"]) == plain_events(service)
