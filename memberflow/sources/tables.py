"""Read the membership tables with their fixed schemas.

Nothing is inferred: each table is read with the schema in
:mod:`memberflow.schemas`, so a missing column is an error and extra columns
are never read.  Column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One membership table, read with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def distinct_commands(df: DataFrame, key: str | list[str] = "seq") -> DataFrame:
    """Collapse redelivered copies: rows equal in ``key`` are one command.

    Copies are equal in every column, so a distinct over whole rows is exact.
    The rows are hash-partitioned by ``key`` first; that partitioning already
    clusters equal rows, so the distinct is a hash aggregate with no second
    shuffle, and later joins on the key can reuse it.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartition(*keys).distinct()


def read_commands(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A command table with redelivered copies collapsed by ``seq``."""
    return distinct_commands(read_table(spark, tables_dir, name), "seq")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table this library writes, or no rows if nothing was written yet; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def goal_codes_from_catalog(catalog: DataFrame) -> tuple[str, ...]:
    """Goal codes ordered by position; the rules need them as a list, as an onboarding form does."""
    return tuple(r["goal"] for r in catalog.select("goal", "position").orderBy("position").collect())


def goal_codes(spark: SparkSession, tables_dir: str) -> tuple[str, ...]:
    return goal_codes_from_catalog(read_table(spark, tables_dir, "goal_catalog"))


def with_null_safe_key(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Add a join key that spreads null keys instead of piling them up.

    An outer join sends every null key to one partition; a null key is
    replaced by a value that cannot match any real key and differs per row.
    """
    return df.withColumn(alias, F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.col("seq").cast("string"))))
