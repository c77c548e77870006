"""Exact top-k per group without sending a whole group to one task.

Rows are first ranked inside (group, hash bucket) partitions and cut to ``k``; the final
ranking per group then sees at most ``buckets * k`` candidates. The union of per-bucket
top-k rows contains the group's top-k, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    bucket_by: Sequence[str], buckets: int = 64, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k in column ``rank``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    bucket = F.pmod(F.xxhash64(*bucket_by), F.lit(buckets))
    local = Window.partitionBy(*group, bucket).orderBy(*order)
    final = Window.partitionBy(*group).orderBy(*order)
    candidates = df.withColumn("_local_rank", F.row_number().over(local)).where(F.col("_local_rank") <= k)
    ranked = candidates.drop("_local_rank").withColumn(rank, F.row_number().over(final))
    return ranked.where(F.col(rank) <= k)
