"""The durable member event log.

Each batch has its own folder, partitioned by ``event_type``.  Writing a batch replaces that
folder as a whole, so a retried batch neither duplicates events nor leaves old ones behind, while
events of other batches accumulate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.schemas import MEMBER_EVENTS
from memberflow.sources.published import Staged, TableSet
from memberflow.sources.tables import read_or_empty


def write_events(events: DataFrame, path: str, batch_id: int) -> None:
    """Append (or rewrite) the events of one batch."""
    (events.select(*MEMBER_EVENTS.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("event_type").parquet(f"{path}/batch_id={batch_id}"))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The event log as written, one row per event; empty when nothing was written yet."""
    schema = T.StructType([*MEMBER_EVENTS.fields, T.StructField("batch_id", T.LongType())])
    return read_or_empty(spark, path, schema).select(*MEMBER_EVENTS.fieldNames())


#: What makes two events the same one.
EVENT_KEY = ["seq", "event_type", "member_id"]


def stage_events(log: TableSet, events: DataFrame, batch: int | None = None) -> Staged:
    """Write a batch of events aside for a growing log; publishing it adds it to the other batches.

    Without a number the batch gets the next free one.  Events that other batches hold already are
    left out, so running a job again, with other cuts or after a failure, never repeats one.
    ``events`` is read twice and should be a written table.
    """
    others = [b for b in log.parts("events") if b != batch]
    if others:
        low, high = events.agg(F.min("seq"), F.max("seq")).first()
        held = log.read("events", MEMBER_EVENTS, others).filter(F.col("seq").between(low, high))
        events = events.join(held.select(*EVENT_KEY), EVENT_KEY, "left_anti")
    number = batch if batch is not None else max(others, default=-1) + 1
    return log.stage("events", events.select(*MEMBER_EVENTS.fieldNames()), number, ["event_type"])


def read_log(log: TableSet) -> DataFrame:
    """All events of a growing log."""
    return log.read("events", MEMBER_EVENTS)
