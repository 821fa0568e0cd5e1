"""Rows without a partner are dropped before a join, and no others."""

from pyspark.sql import functions as F

from memberflow.operators.prefilter import possible_partners


def test_partners_stay_and_most_others_go(spark):
    rows = spark.range(20_000).select("id", F.concat(F.lit("k"), F.col("id")).alias("key"))
    rows = rows.union(rows.where("id < 10")).union(spark.sql("select -1L, cast(null as string)"))
    keys = rows.where("id % 100 = 0").select(F.col("key").alias("k"))
    kept = possible_partners(rows, F.col("key"), keys, F.col("k"))
    assert kept.columns == rows.columns
    ids = sorted(r.id for r in kept.collect())
    assert [i for i in ids if i % 100 == 0] == [0, *range(0, 20_000, 100)]
    assert len(ids) < 220


def test_without_keys_nothing_stays(spark):
    rows = spark.range(10)
    assert possible_partners(rows, F.col("id"), rows.where("id > 99"), F.col("id")).count() == 0
