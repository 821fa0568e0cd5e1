"""Heavy hitters and distinct counts of sign-up emails.

* :func:`top_keys` ranks keys by count: a grouped count (partially
  aggregated) followed by a top-k, which Spark plans as a per-partition
  top-k merged in one small final step.
* :func:`approx_distinct` is HyperLogLog++ (``approx_count_distinct``): one
  fixed-size register array per task, merged, with no shuffle of the keys.
* :func:`heavy_hitters` keeps the keys with a large share of the rows, from a
  grouped count (partially aggregated, so a hot key costs one row per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_keys(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` keys with most rows: ``rank, key, requests``; ties by key ascending."""
    counts = df.groupBy(key).agg(F.count("*").alias("requests"))
    top = counts.orderBy(F.col("requests").desc(), F.col(key).asc()).limit(k)
    # The window sees at most k rows: the top-k has already been taken.
    rank = F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, "requests")


def approx_distinct(df: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null values of ``key`` (one row)."""
    return df.agg(F.approx_count_distinct(key, rsd).cast("double").alias("distinct_emails"))


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows with a key, and how many they hold."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").cast("double").alias("requests"))
    return counts.filter(F.col("requests") >= counts.select(F.sum("requests")).scalar() * F.lit(min_share))
