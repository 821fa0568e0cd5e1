"""Merging command tables into one log and numbering it.

A global 1-based position over billions of commands cannot come from a
window without partitioning (that runs in one task).  Instead the log is
range-partitioned by ``seq``, each range is written with its partition
number, the per-range counts (one row per range) give each range's offset,
and rows are numbered within their range.  Two shuffles, both balanced,
because ``seq`` is unique after copies are collapsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberflow.sources.tables import read_table

#: The command tables of the log and the column that orders them.
COMMAND_TABLES = ("signup_requests", "onboarding_requests", "api_requests", "intent_messages")


def merged_command_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct seq of the command tables: ``seq, ts, source``.

    Copies of a command collapse.  A seq found in two tables is an input
    error: the job fails when it meets one (``raise_error`` inside the plan,
    so no extra pass is needed to check).  Tables are tagged with a small
    integer while grouping, so the aggregate holds only fixed-width values
    and runs as a hash aggregate.
    """
    parts = None
    for i, name in enumerate(COMMAND_TABLES):
        part = read_table(spark, tables_dir, name).select("seq", "ts", F.lit(i).alias("_source"))
        parts = part if parts is None else parts.unionByName(part)
    grouped = parts.groupBy("seq").agg(F.min("_source").alias("_first"), F.max("_source").alias("_last"),
                                       F.min("ts").alias("ts"))
    names = F.array(*[F.lit(n) for n in COMMAND_TABLES])
    first, last = F.element_at(names, F.col("_first") + 1), F.element_at(names, F.col("_last") + 1)
    checked = F.when(F.col("_first") != F.col("_last"),
                     F.raise_error(F.format_string("seq %d appears in both %s and %s", F.col("seq"), first, last))
                     ).otherwise(first)
    return grouped.select("seq", "ts", checked.cast("string").alias("source"))


#: Row numbers within a partition occupy the low 33 bits of ``monotonically_increasing_id``.
_ROW_BITS = 33


def with_positions(spark: SparkSession, df: DataFrame, key: str, work_dir: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``position``: the 1-based rank of the unique ``key`` over the whole table.

    One range shuffle: each range is sorted and numbered where it lies (the
    partition's own row counter), written with its range number, and the
    per-range counts (one row per range) give each range's offset.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, key).sortWithinPartitions(key)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS)))
    path = f"{work_dir}/ranged"
    ranged.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    # One row per range: small and bounded by the partition count, so the
    # running sum runs in one task and the join broadcasts it.
    counts = stored.groupBy("_range").agg(F.count("*").alias("_n"))
    offsets = counts.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"))
    numbered = stored.join(F.broadcast(offsets), "_range").withColumn(
        "position", (F.col("_offset") + F.col("_row") + 1).cast("bigint"))
    return numbered.drop("_range", "_row", "_offset")
