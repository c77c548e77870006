"""Keyed tables changed by batches: generated ids, inserts, upserts, deletes, change logs.

A change log row has an ``op`` ('create', 'update' or 'delete'), the caller's order
``seq`` (unique), the key and the new values. Per key, changes apply in ``seq`` order:
a create appends its row, an update replaces every row with the key, a delete removes
them. That order only matters relative to the key's last update or delete, so a whole
log reduces to one join: the last replacing change per key, plus the creates after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CREATE, UPDATE, DELETE = "create", "update", "delete"
OPS = (CREATE, UPDATE, DELETE)
#: Id value that asks for a generated id.
NEW_ID = -1


def asks_for_key(changes: DataFrame, key: str) -> Column:
    """Whether a change is a create that wants a generated key; only whole numbers are generated."""
    if dict(changes.dtypes)[key] == "string":
        return F.lit(False)
    return F.coalesce((F.col("op") == CREATE) & (F.col(key) == NEW_ID), F.lit(False))


def next_id_value(stored: DataFrame, changes: DataFrame | None = None, id_col: str = "id") -> Column:
    """Scalar column: 1 + the largest non-NULL id among ``stored`` rows and the explicit
    (not -1) ids of ``changes``; 1 when there is none."""
    ids = stored.select(F.col(id_col).alias("_id"))
    if changes is not None:
        ids = ids.unionByName(changes.select(F.col(id_col).alias("_id")).where(F.col("_id") != NEW_ID))
    return ids.agg(F.coalesce(F.max("_id"), F.lit(0)) + 1).scalar()


def number_rows(rows: DataFrame, order: str, start: Column, out: str = "id",
                buckets: int = 256) -> DataFrame:
    """Number ``rows`` ``start``, ``start + 1``, ... in order of the unique column ``order``.

    No task sees all rows: approximate quantiles of ``order`` split the rows into balanced
    buckets, each bucket is ranked on its own, and the bucket sizes, a table of at most
    ``buckets`` rows, give each bucket its offset. The quantiles are one scalar subquery,
    computed once per run, so every task uses the same split and the numbering is
    contiguous and independent of partitioning.
    """
    if buckets <= 1:
        bucketed = rows.withColumn("_bucket", F.lit(0))
    else:
        fractions = [i / buckets for i in range(1, buckets)]
        bounds = rows.agg(F.percentile_approx(order, fractions, 10000).alias("b")).scalar()
        bucketed = (rows.withColumn("_bounds", bounds)
                    .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(order))))
                    .drop("_bounds"))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(order))
    numbered = (bucketed.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
                .withColumn(out, start + F.coalesce(F.col("_offset"), F.lit(0)) + rank - 1))
    return numbered.drop("_bucket", "_offset")


def split_new_ids(changes: DataFrame, stored: DataFrame, id_col: str = "id",
                  order: str = "seq", start: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split off the creates with id -1 and number them above every stored and explicit id.

    Returns ``(explicit, generated)``. A generated id exceeds every id any change names,
    so no later change can touch a generated row: it is simply appended.
    """
    if start is None:
        start = next_id_value(stored, changes, id_col)
    asking = (F.col("op") == CREATE) & (F.col(id_col) == NEW_ID)
    explicit = changes.where(~F.coalesce(asking, F.lit(False)))
    numbered = number_rows(changes.where(asking).drop(id_col), order, start, out=id_col)
    return explicit, numbered.select(*changes.columns)


def assign_new_ids(changes: DataFrame, stored: DataFrame, id_col: str = "id", order: str = "seq") -> DataFrame:
    """Give creates with id -1 the ids above every stored and explicit id, in ``order``."""
    explicit, generated = split_new_ids(changes, stored, id_col, order)
    return explicit.unionByName(generated)


def apply_changes(stored: DataFrame, changes: DataFrame, key: str, columns: Sequence[str],
                  distinct_first: bool = True, generated: DataFrame | None = None) -> DataFrame:
    """Apply a valid change log to ``stored`` as if one change at a time in ``seq`` order.

    ``changes`` holds ``op``, ``seq`` and ``columns`` (the key among them). Rows with a NULL
    key are never touched. ``distinct_first`` starts from the distinct stored rows.
    ``generated`` holds creates whose keys no change can name (see ``split_new_ids``);
    they are appended as they are.
    """
    base = stored.select(*columns)
    if distinct_first:
        base = base.distinct()
    values = [c for c in columns if c != key]
    last = (changes.where(F.col("op").isin(UPDATE, DELETE))
            .groupBy(key).agg(F.max(F.struct("seq", "op", *values)).alias("_last")))
    kept = base.join(last.select(key), key, "left_anti")
    replaced = last.where(F.col("_last.op") == UPDATE).select(
        key, *[F.col(f"_last.{c}").alias(c) for c in values])
    appended = (changes.where(F.col("op") == CREATE)
                .join(last.select(key, F.col("_last.seq").alias("_last_seq")), key, "left")
                .where(F.col("_last_seq").isNull() | (F.col("seq") > F.col("_last_seq"))))
    result = kept.unionByName(replaced.select(*columns)).unionByName(appended.select(*columns))
    if generated is not None:
        result = result.unionByName(generated.select(*columns))
    return result


def compact_changes(changes: DataFrame, key: str) -> DataFrame:
    """The smallest log that applies like ``changes``: per key, its last update or delete
    and the creates after it, plus every create asking for a generated id.

    Every key named by a change keeps at least one row, so the largest explicit id, and
    with it every generated id, is unchanged by compaction.
    """
    asking = asks_for_key(changes, key)
    replacing = changes.where(F.col("op").isin(UPDATE, DELETE))
    last = replacing.groupBy(key).agg(F.max("seq").alias("_last_seq"))
    kept_replace = replacing.join(last, key).where(F.col("seq") == F.col("_last_seq")).drop("_last_seq")
    creates = (changes.where((F.col("op") == CREATE) & ~asking).join(last, key, "left")
               .where(F.col("_last_seq").isNull() | (F.col("seq") > F.col("_last_seq"))).drop("_last_seq"))
    return (kept_replace.unionByName(creates.select(*changes.columns))
            .unionByName(changes.where(asking)))


def latest_per_key(changes: DataFrame, key: str, columns: Sequence[str], order: str = "seq") -> DataFrame:
    """One row per key: the change with the highest ``order`` value."""
    values = [c for c in columns if c != key]
    best = changes.groupBy(key).agg(F.max(F.struct(order, *values)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in values]).select(*columns)


def upsert(stored: DataFrame, rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Distinct stored rows whose key is not in ``rows`` (NULL keys kept), plus ``rows``."""
    kept = stored.select(*columns).distinct().join(rows.select(key).distinct(), key, "left_anti")
    return kept.unionByName(rows.select(*columns))


def delete_keys(stored: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Every row whose key is not listed; duplicates and NULL keys stay."""
    return stored.join(keys.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti") \
                 .select(*stored.columns)


def delete_not_in(stored: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The legacy ``NOT IN`` delete: under three-valued logic NULL keys are removed as well."""
    return delete_keys(stored.where(F.col(key).isNotNull()), keys, key)
