"""Jobs over the requests of all channels together, as a service with a single member table gets them.

Each job takes a session and the folder of tables, like those in :mod:`memberflow.jobs`.  The judged
requests are written once per run; the outputs and reports derive from that ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.plans import channels as C
from memberflow.plans import replay as R
from memberflow.plans.reuse import Reuse
from memberflow.schemas import MEMBER_COLUMNS, MEMBER_ONBOARDED, MEMBER_STORE
from memberflow.session import new_work_dir
from memberflow.sources.events import read_log, stage_events
from memberflow.sources.published import TableSet
from memberflow.sources.tables import goal_codes, read_table
from memberflow.streaming.jobs import stored_ranges

OUTCOMES = T.StructType([T.StructField("seq", T.LongType()), T.StructField("source", T.StringType()),
                         T.StructField("member_id", T.StringType()), T.StructField("error_code", T.StringType())])


def _tables(spark: SparkSession, job: str, out_dir: str | None) -> TableSet:
    return TableSet(spark, out_dir or new_work_dir(spark, job))


def _judged(tables: TableSet, requests: C.Requests, keys: DataFrame, tables_dir: str) -> DataFrame:
    """The ledger of all requests, written aside and read back."""
    with Reuse() as reuse:
        ledger = C.channel_ledger(requests, keys, goal_codes(tables.spark, tables_dir), reuse)
        return tables.read_staged([tables.stage("ledger", ledger)], ledger.schema)


def all_channel_ledger(spark: SparkSession, tables_dir: str, job: str = "all_channels") -> DataFrame:
    """Every request of every channel judged in one order against the stored members."""
    keys = R.stored_member_keys(read_table(spark, tables_dir, "member_store"))
    return _judged(_tables(spark, job, None), C.read_requests(spark, tables_dir), keys, tables_dir)


def run_all_channels(spark: SparkSession, tables_dir: str, out_dir: str) -> TableSet:
    """Apply every request to the stored members and publish ``outcomes``, ``members``, ``events`` and ``quarantine``.

    The four tables become visible together.  A new member with the id of a stored one stops the job
    before that.  A later run in the same folder replaces the tables, but its events join those of
    earlier runs.
    """
    tables, store, requests = TableSet(spark, out_dir), read_table(spark, tables_dir, "member_store"), C.read_requests(spark, tables_dir)
    ledger = _judged(tables, requests, R.stored_member_keys(store), tables_dir)
    C.refuse_reused_ids(ledger, store)
    outcomes = C.request_outcomes(ledger)
    tables.publish([
        tables.stage("outcomes", outcomes), tables.stage("members", R.members_from_ledger(store, ledger)),
        tables.stage("quarantine", C.unreadable_requests(outcomes, requests)),
        stage_events(tables, R.events_from_ledger(ledger))])
    return tables


def replay_all_channels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the requests of all channels, in one order, to one member table; one outcome per request."""
    return run_all_channels(spark, tables_dir, out_dir or new_work_dir(spark, "replay_all_channels")).read("outcomes", OUTCOMES)


def add_event_batch(log: TableSet, tables_dir: str, batch: int, low: int, high: int) -> None:
    """Judge the requests with a ``seq`` from ``low`` to ``high`` and make their events batch ``batch`` of the log.

    The log itself tells what happened before: members registered and onboarded by smaller seqs.  So a
    batch can be written again at any time and replaces only its own events.
    """
    spark = log.spark
    store = read_table(spark, tables_dir, "member_store")
    with Reuse() as reuse:
        keys = reuse(C.keys_after_events(R.stored_member_keys(store), read_log(log).filter(F.col("seq") < low)))
        requests = C.read_requests(spark, tables_dir).each(lambda df: df.filter(F.col("seq").between(low, high)))
        ledger = _judged(log, requests, keys, tables_dir)
    C.refuse_reused_ids(ledger, store)
    log.publish([stage_events(log, R.events_from_ledger(ledger), batch)])


def accumulate_member_events(spark: SparkSession, tables_dir: str, k: int = 3, out_dir: str | None = None) -> DataFrame:
    """The growing event log of the whole service, after ``k`` consecutive batches of requests were added to it.

    A run that was stopped goes on with the batches that are missing, cut as in the first run.
    """
    log = _tables(spark, "accumulate_member_events", out_dir)
    ranges = stored_ranges(spark, f"{log.root}/ranges", C.read_requests(spark, tables_dir).seqs(), k)
    done = log.parts("events")
    for batch, (low, high) in enumerate(ranges):
        if batch not in done:
            add_event_batch(log, tables_dir, batch, low, high)
    return read_log(log)


# ---------------------------------------------------------------------------
# Reports


def members_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members counted by the channel that registered them and the channel that onboarded them."""
    return C.members_by_channel(all_channel_ledger(spark, tables_dir), read_table(spark, tables_dir, "member_store"))


def onboarding_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's new members by the week in which they were onboarded, with the share onboarded so far."""
    return C.onboarding_cohorts(all_channel_ledger(spark, tables_dir))


def member_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request that concerned each member, from any channel, with the member's status after it."""
    return C.member_timeline(all_channel_ledger(spark, tables_dir), read_table(spark, tables_dir, "member_store"))


def recover_stranded_members(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Onboard the members whom a failed agent intent left registered, with their own corrected retry.

    Publishes the repaired member table, and one event for each repaired member on top of the replay's.
    """
    store = read_table(spark, tables_dir, "member_store")
    tables = _tables(spark, "recover_stranded_members", out_dir)
    ledger = _judged(tables, C.read_requests(spark, tables_dir), R.stored_member_keys(store), tables_dir)
    C.refuse_reused_ids(ledger, store)
    staged = tables.stage("repairs", C.stranded_repairs(ledger))
    schema = C.stranded_repairs(ledger).schema
    repairs = tables.read_staged([staged], schema)
    made = repairs.filter("repair_seq is not null")
    members = R.apply_onboardings(R.members_from_ledger(store, ledger), made.withColumnRenamed("onboarded_at", "ts"))
    events = made.select(F.col("repair_seq").alias("seq"), F.lit(MEMBER_ONBOARDED).alias("event_type"), "member_id",
                         F.lit(None).cast("string").alias("email"), "goals", F.col("onboarded_at").alias("occurred_at"))
    tables.publish([staged, tables.stage("members", members.select(*MEMBER_COLUMNS)),
                    stage_events(tables, R.events_from_ledger(ledger).unionByName(events))])
    return tables.read("repairs", schema)


def read_members(tables: TableSet) -> DataFrame:
    """The published member table of a job."""
    return tables.read("members", MEMBER_STORE)
