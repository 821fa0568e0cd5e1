"""Words and shingles as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATOR_RUN), lambda w: w != "")


def shingle_hashes(tokens: Column, size: int, start: Column | None = None, step: Column | int = 1) -> Column:
    """Hashes of every run of ``size`` words, or of the whole sequence if it is shorter; none without words."""
    last = F.greatest(F.size(tokens) - F.lit(size), F.lit(0))
    return F.when(F.size(tokens) > 0, F.transform(
        F.sequence(F.lit(0) if start is None else start, last, F.lit(step) if isinstance(step, int) else step),
        lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(size)]))).otherwise(F.array().cast("array<bigint>"))
