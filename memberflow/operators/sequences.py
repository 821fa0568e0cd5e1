"""The next or previous row of the same key, and running totals per key, without a task that holds a whole key.

A plain window per key sorts all rows of a key in one task, and one email can have a third of them.
Here the order is cut into blocks.  A first window works inside (key, block), and a second one
carries one value per block over the borders.  So the largest group is the rows of one key in one
block, or the blocks of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks that the whole order is cut into.
BLOCKS = 4096


def block_of(order: str, span: DataFrame, blocks: int = BLOCKS) -> Column:
    """The block of an integer ``order``; ``span`` is a table with all its values, of which only the ends are read."""
    low, high = span.agg(F.min(order), F.max(order)).first()
    if low is None:
        return F.lit(0).cast("long")
    return F.expr(f"({order} - {low}L) div {(high - low) // blocks + 1}L")


def with_neighbour(rows: DataFrame, key: str, order: str, values: list[str], name: str, block: Column, following: bool = True) -> DataFrame:
    """Add a struct of ``values`` from the key's following (or preceding) row; null if there is none.

    ``order`` is unique within a key, and rows with a null key have no neighbours.
    """
    shift, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    rows = rows.withColumn("_block", block).withColumn("_own", F.struct(*values))
    edges = rows.groupBy(key, "_block").agg(edge("_own", order).alias("_edge")).select(
        F.col(key).alias("_key"), F.col("_block").alias("_at"),
        shift("_edge").over(Window.partitionBy(key).orderBy("_block")).alias("_outside"))
    inside = F.when(F.col(key).isNotNull(), shift("_own").over(Window.partitionBy(key, "_block").orderBy(order)))
    return (rows.withColumn("_inside", inside).join(edges, (F.col(key) == F.col("_key")) & (F.col("_block") == F.col("_at")), "left")
            .withColumn(name, F.coalesce("_inside", "_outside")).drop("_block", "_own", "_inside", "_outside", "_key", "_at"))


def with_sum_before(rows: DataFrame, key: str, order: str, amount: str, name: str, block: Column) -> DataFrame:
    """Add the sum of ``amount`` over the key's rows with a smaller ``order``; zero if there are none."""
    rows = rows.withColumn("_block", block)
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(key, "_block").agg(F.sum(amount).alias("_sum")).select(
        F.col(key).alias("_key"), F.col("_block").alias("_at"), F.sum("_sum").over(earlier).alias("_outside"))
    inside = F.sum(amount).over(Window.partitionBy(key, "_block").orderBy(order).rangeBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_inside", inside).join(sums, (F.col(key) == F.col("_key")) & (F.col("_block") == F.col("_at")), "left")
            .withColumn(name, F.coalesce("_inside", F.lit(0)) + F.coalesce("_outside", F.lit(0))).drop("_block", "_inside", "_outside", "_key", "_at"))
