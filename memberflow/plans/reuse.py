"""Keep intermediate results that several branches of one job read.

Column pruning gives each branch of a plan its own projection, so Spark
cannot reuse one branch's shuffle for another; the branches would repeat the
scan, the copy collapse and the checks.  A job that reads an intermediate
more than once persists it (memory, spilling to disk; a lost executor's
blocks are recomputed from lineage) for as long as the job runs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


class Reuse:
    """Persist DataFrames for the length of a ``with`` block."""

    def __init__(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
        self.level = level
        self.frames: list[DataFrame] = []

    def __call__(self, df: DataFrame) -> DataFrame:
        kept = df.persist(self.level)
        self.frames.append(kept)
        return kept

    def release(self) -> None:
        for df in self.frames:
            df.unpersist()
        self.frames.clear()

    def __enter__(self) -> "Reuse":
        return self

    def __exit__(self, *exc) -> None:
        self.release()


def no_reuse(df: DataFrame) -> DataFrame:
    """Leave the plan as it is (for lazily returned results)."""
    return df
