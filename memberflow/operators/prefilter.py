"""Drop rows that cannot find a partner before a join sends them to other tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in a filter.  Its size is fixed, so it fits every task; with very many keys it just lets more rows through.
WORDS = 1 << 19


def possible_partners(rows: DataFrame, key: Column, others: DataFrame, other_key: Column) -> DataFrame:
    """``rows`` without most of those whose ``key`` is no ``other_key`` of ``others``.

    Every row that has a partner stays, so a join that follows returns the same as without this step.
    Each key of ``others`` sets one bit by its hash, and only the bits are sent to all tasks.
    """
    bit = lambda k: F.pmod(F.xxhash64(k), F.lit(64 * WORDS))
    word, mask = lambda b: F.shiftright(b, 6), F.expr("shiftleft(1L, cast(_bit % 64 as int))")
    bits = (others.select(bit(other_key).alias("_bit")).groupBy(word(F.col("_bit")).alias("_word"))
            .agg(F.bit_or(mask).alias("_bits")))
    return (rows.withColumn("_bit", bit(key)).join(F.broadcast(bits), word(F.col("_bit")) == F.col("_word"))
            .where(F.col("_bits").bitwiseAND(mask) != 0).select(*rows.columns))
