"""Jobs over the feed of member saves: the table's history, the events behind it, and its faults day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.plans import saves as P
from memberflow.plans.reuse import Reuse
from memberflow.session import new_work_dir
from memberflow.sources.events import stage_events
from memberflow.sources.published import TableSet
from memberflow.sources.tables import goal_codes, read_table


def _store_and_saves(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "member_store"), read_table(spark, tables_dir, "member_saves")


def member_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each stored member, with the saves that made and replaced it (table written)."""
    tables = TableSet(spark, out_dir or new_work_dir(spark, "member_history"))
    with Reuse() as reuse:
        history = P.member_history(*_store_and_saves(spark, tables_dir), reuse)
        tables.publish([tables.stage("history", history)])
    return tables.read("history", history.schema)


def member_events_from_saves(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The domain event behind each save, or why there can be none (event log and quarantine written)."""
    tables = TableSet(spark, out_dir or new_work_dir(spark, "member_events_from_saves"))
    with Reuse() as reuse:
        found = P.events_behind_saves(*_store_and_saves(spark, tables_dir), goal_codes(spark, tables_dir), reuse)
        staged = tables.stage("saves", found)
    written = tables.read_staged([staged], found.schema)
    events = written.filter("event_type is not null").withColumnsRenamed({"save_seq": "seq", "id": "member_id"})
    tables.publish([staged, stage_events(tables, events), tables.stage("quarantine", written.filter("problem is not null").select("save_seq", "id", "problem"))])
    return written


def daily_store_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that broke each rule of the stored table at the end of each day on which something was saved."""
    return P.daily_audit(*_store_and_saves(spark, tables_dir), goal_codes(spark, tables_dir))
