"""Positions in a global order, or in an order within groups, without one task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoresh.session import checkpoint_dir


def numbered(rows: DataFrame, order: Sequence[Column], group: str | None = None, out: str = "position") -> DataFrame:
    """``rows`` with a column ``out`` that counts 1, 2, ... in ``order``, anew in each ``group``.

    A range-partitioned sort deals neighbouring rows to one task. Each partition then only needs to
    know how many rows of its groups lie in earlier ones: a table with a row for each group and each
    partition it touches. A group that holds most rows spreads over many partitions.
    """
    checkpoint_dir(rows.sparkSession)
    keys = [F.col(group).asc_nulls_first()] if group else []
    placed = rows.orderBy(*keys, *order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of the id are the partition, the lower 33 count the rows in it.
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    name = F.col(group) if group else F.lit(0)
    shares = placed.groupBy("_part", name.alias("_group")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select(F.col("_part").alias("_of"), "_group", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    joined = placed.join(starts, (F.col("_part") == F.col("_of")) & name.eqNullSafe(F.col("_group")))
    return joined.select(*rows.columns, (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias(out))
