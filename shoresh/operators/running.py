"""Running totals and as-of joins that split the rows of one frequent key over many tasks.

A window over a key sends all its rows to one task. Keys with very many rows are therefore cut into
buckets along their order: a window runs inside each bucket, and a table with one row per such key and
bucket carries the totals of earlier buckets forward. All other keys stay whole, so that nothing has to
be carried for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How each total is taken over rows, and how those of two parts are combined. NULLs are skipped.
TOTALS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "xor": (F.bit_xor, lambda a, b: F.coalesce(a, F.lit(0)).bitwiseXOR(F.coalesce(b, F.lit(0)))),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}
#: A key with more rows than this is cut into buckets.
LARGE_KEY = 100_000


def running(rows: DataFrame, key: str, order: Sequence[Column], bucket: Column, totals: dict[str, tuple[str, Column]],
            with_current: bool = True) -> DataFrame:
    """Add a column for each of ``totals`` {name: (kind, value)} over the rows of the same key up to this one.

    ``bucket`` must rise with ``order``. Without ``with_current`` a row's own value is left out. Keys
    must not be NULL. ``rows`` is read three times, so it should be stored or cheap to compute.
    """
    # Keys that share a hash are counted together, which at worst cuts one that is not large.
    hashed = rows.withColumn("_hash", F.xxhash64(key))
    large = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > LARGE_KEY).select("_hash", F.lit(True).alias("_large"))
    cut = hashed.join(F.broadcast(large), "_hash", "left").withColumn("_bucket", F.when(F.col("_large"), bucket)).drop("_large")
    part = ["_hash", key, "_bucket"]
    here = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if with_current else -1)
    before = Window.partitionBy("_hash", key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (cut.where(F.col("_bucket").isNotNull()).groupBy(*part)
            .agg(*[TOTALS[kind][0](value).alias(f"_earlier_{name}") for name, (kind, value) in totals.items()]))
    carried = sums.select(*part, *[TOTALS[kind][0](f"_earlier_{name}").over(before).alias(f"_earlier_{name}")
                                   for name, (kind, _) in totals.items()])
    inside = cut.withColumns({name: TOTALS[kind][0](value).over(here) for name, (kind, value) in totals.items()})
    joined = inside.join(carried, part, "left")
    return joined.withColumns({name: TOTALS[kind][1](F.col(name), F.col(f"_earlier_{name}")) for name, (kind, _) in totals.items()}) \
                 .drop("_hash", "_bucket", *[f"_earlier_{name}" for name in totals])


def as_of(events: DataFrame, states: DataFrame, key: str, state: str, time: str = "ts") -> DataFrame:
    """``events`` with a column ``state``: the latest one in ``states`` of the same key at or before the event's time.

    ``states`` holds the key and a struct named ``state`` whose first field is its time; the other
    fields break ties. Events with a NULL key, or with no state yet, get NULL.
    """
    return _up_to(events, states.select(key, F.col(state)[time].alias("_time"), state), key, state, "max", time)


def sum_as_of(events: DataFrame, steps: DataFrame, key: str, value: str, time: str = "ts") -> DataFrame:
    """``events`` with a column ``value``: its sum over the ``steps`` of the same key at or before the event's time.

    ``steps`` holds the key, the time and the value. Events with a NULL key get NULL.
    """
    return _up_to(events, steps.select(key, F.col(time).alias("_time"), value), key, value, "sum", time)


def _up_to(events: DataFrame, entries: DataFrame, key: str, name: str, kind: str, time: str) -> DataFrame:
    """``events`` with the total ``kind`` of the column ``name`` over ``entries`` (key, ``_time``, ``name``) up to each event."""
    columns = [c for c in events.columns if c != key]
    nothing = F.lit(None).cast(dict(entries.dtypes)[name]).alias(name)
    named = events.where(F.col(key).isNotNull()).select(key, F.col(time).alias("_time"), nothing, F.struct(*columns).alias("_event"))
    event = named.schema["_event"].dataType
    line = entries.where(F.col(key).isNotNull()).withColumn("_event", F.lit(None).cast(event)).unionByName(named)
    joined = running(line, key, ["_time", F.col("_event").isNotNull()], F.date_trunc("hour", "_time"),
                     {"_total": (kind, F.col(name))}).where(F.col("_event").isNotNull())
    found = joined.select(key, *[F.col(f"_event.{c}").alias(c) for c in columns], F.col("_total").alias(name))
    return found.select(*events.columns, name).unionByName(events.where(F.col(key).isNull()).select(*events.columns, nothing))
