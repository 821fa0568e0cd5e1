"""Tables that change together, or not at all.

New files are written aside, where no reader looks.  Publishing adds one marker file, which names
the folders that are current from then on, for any number of tables at once.  So readers see a job's
outputs all together, an audit can stop a job before anything shows, and a failed attempt leaves
only files that nobody reads.

A table consists of parts (one for a whole table, or one per batch or bucket), and publishing a part
again replaces that part alone.  There is one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.sources.tables import read_or_empty

MARKS = T.StructType([T.StructField("version", T.LongType()), T.StructField("name", T.StringType()),
                      T.StructField("part", T.LongType()), T.StructField("run", T.StringType())])


@dataclass(frozen=True)
class Staged:
    """A part of a table that is written but not yet visible."""

    name: str
    part: int
    run: str


class TableSet:
    """The tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def stage(self, name: str, rows: DataFrame, part: int = 0, partition_by: Sequence[str] = ()) -> Staged:
        """Write one part of a table aside."""
        staged = Staged(name, part, uuid.uuid4().hex)
        rows.write.partitionBy(*partition_by).parquet(self._folder(staged))
        return staged

    def stage_parts(self, name: str, rows: DataFrame) -> list[Staged]:
        """Write several parts aside at once: ``part`` names that of each row.

        Each task writes a file per part, so the rows go to no other task first.
        """
        run = uuid.uuid4().hex
        rows.write.partitionBy("part").option("compression", "zstd").parquet(f"{self.root}/{name}/run={run}")
        parts = read_or_empty(self.spark, f"{self.root}/{name}/run={run}", T.StructType([T.StructField("part", T.LongType())]))
        return [Staged(name, row.part, run) for row in parts.distinct().collect()]  # one row per part

    def publish(self, staged: Iterable[Staged]) -> None:
        """Make the staged parts current, all at once."""
        rows = [(self._last_version() + 1, s.name, s.part, s.run) for s in staged]
        self.spark.createDataFrame(rows, MARKS).coalesce(1).write.mode("append").parquet(f"{self.root}/marks")

    def parts(self, name: str) -> dict[int, str]:
        """The parts of a table that are current, and the run that wrote each."""
        marks = self._marks().where(F.col("name") == name).groupBy("part").agg(F.max_by("run", "version").alias("run"))
        return {row.part: row.run for row in marks.collect()}  # one row per batch or bucket

    def read(self, name: str, schema: T.StructType, parts: Iterable[int] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its parts; none if nothing was published."""
        current = self.parts(name)
        wanted = current if parts is None else [p for p in parts if p in current]
        return self._read([Staged(name, p, current[p]) for p in wanted], schema)

    def read_staged(self, staged: Sequence[Staged], schema: T.StructType) -> DataFrame:
        """Parts of one table as they were written, visible or not."""
        return self._read(staged, schema)

    def _folder(self, staged: Staged) -> str:
        return f"{self.root}/{staged.name}/run={staged.run}/part={staged.part}"

    def _marks(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/marks", MARKS)

    def _last_version(self) -> int:
        return self._marks().agg(F.max("version")).first()[0] or 0

    def _read(self, staged: Sequence[Staged], schema: T.StructType) -> DataFrame:
        if not staged:
            return self.spark.createDataFrame([], schema)
        runs = self.spark.read.option("basePath", f"{self.root}/{staged[0].name}").schema(
            T.StructType([*schema.fields, T.StructField("run", T.StringType()), T.StructField("part", T.LongType())]))
        return runs.parquet(*map(self._folder, staged)).select(*schema.fieldNames())
