"""Physical plans have the shape the jobs are designed for."""


from memberflow import jobs
from memberflow.plans import api, replay
from memberflow.sources.tables import read_commands, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replay_plan_has_no_python_windows_or_cross_joins(spark, small):
    ledger = replay.replay_ledger(read_commands(spark, small, "signup_requests"),
                                  read_commands(spark, small, "onboarding_requests"),
                                  read_table(spark, small, "member_store"))
    plan = plan_of(ledger)
    for forbidden in ("Window", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct",
                      "BroadcastNestedLoopJoin", "SortAggregate"):
        assert forbidden not in plan, forbidden
    # Winners per email and per member are aggregated on the map side before any shuffle.
    assert "partial_min(seq" in plan


def test_api_plan_has_no_python(spark, small):
    ledger = api.api_ledger(read_commands(spark, small, "api_requests"), read_table(spark, small, "member_store"))
    plan = plan_of(ledger)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_conversation_windows_are_partitioned(spark, small):
    plan = plan_of(jobs.conversation_context(spark, small))
    assert "Window" in plan
    assert "SinglePartition" not in plan
    assert "hashpartitioning(conv_id" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = plan_of(jobs.check_birth_dates(spark, small))
    assert "ReadSchema: struct<seq:bigint,ts:timestamp,date_of_birth:date>" in plan or \
        "struct<seq:bigint,ts:timestamp,member_id:string,goals:array<string>,date_of_birth:date>" in plan
    emails = plan_of(jobs.approx_distinct_signup_emails(spark, small))
    assert "ReadSchema: struct<email:string>" in emails
    assert "Exchange hashpartitioning" not in emails


def test_sketches_do_not_shuffle_keys(spark, small):
    plan = plan_of(jobs.approx_distinct_signup_emails(spark, small))
    assert "approx_count_distinct" in plan or "HyperLogLogPlusPlus" in plan
