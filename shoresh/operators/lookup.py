"""Batch lookups: answer a whole table of requests with one join and no Spark actions.

The looked-up table is first reduced to one row per key, with its match count and its
smallest row in column order (``min`` of a struct orders NULLs first). Each request then
joins at most one row, so it yields exactly one output row. Two policies decide a hit:
``any`` (at least one match) and ``unique`` (exactly one match; two identical rows miss).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLICIES = ("any", "unique")
_KEY, _N, _ROW = "_lookup_key", "_lookup_n", "_lookup_row"


def reduce_by_key(table: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: number of rows and the smallest row of ``values``."""
    return (table.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias(_KEY))
            .agg(F.count(F.lit(1)).alias(_N), F.min(F.struct(*values)).alias(_ROW)))


def same_key(request_key: str) -> Column:
    """The join condition of a log and a ``reduce_by_key`` result.

    The reduced side is already partitioned by its key, and Spark splits a skewed partition only
    where both sides are shuffled for the join. Comparing the keys' hashes as well asks for that.
    """
    return (F.col(request_key) == F.col(_KEY)) & (F.xxhash64(request_key) == F.xxhash64(_KEY))


def lookup(requests: DataFrame, request_key: str, table: DataFrame, key: str,
           values: Sequence[str], policy: str = "any", reduced: DataFrame | None = None) -> DataFrame:
    """Left-join ``requests`` to ``table`` by key.

    Adds ``n_matches`` (0 for a miss or a NULL request key), ``found`` and, for every name
    in ``values``, that column of the matched row, NULL on a miss. ``reduced`` may pass a
    prepared ``reduce_by_key`` result with extra per-key columns, which are kept.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    side = reduced if reduced is not None else reduce_by_key(table, key, values)
    joined = requests.join(side, same_key(request_key), "left").drop(_KEY)
    n = F.coalesce(F.col(_N), F.lit(0).cast("bigint"))
    found = n >= 1 if policy == "any" else n == 1
    out = joined.withColumn("n_matches", n).withColumn("found", found)
    for name in values:
        out = out.withColumn(name, F.when(F.col("found"), F.col(f"{_ROW}.{name}")))
    return out.drop(_N, _ROW)


def distinct_logged(log: DataFrame, key: str) -> DataFrame:
    """One row per logged event when copies logged twice are identical rows.

    In batch a plain ``distinct`` is a hash aggregation, where keeping the first of several
    text values would need a sort-based one. A stream instead keeps only the ids it has
    seen in its de-duplication state.
    """
    return log.dropDuplicates([key]) if log.isStreaming else log.distinct()


def with_sentinel(df: DataFrame, defaults: dict[str, object], found: str = "found") -> DataFrame:
    """Replace the columns of a missed lookup by a default record; ``found`` tells them apart."""
    for name, value in defaults.items():
        df = df.withColumn(name, F.when(F.col(found), F.col(name)).otherwise(F.lit(value)))
    return df
