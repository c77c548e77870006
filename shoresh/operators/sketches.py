"""Approximate statistics from mergeable sketches, computed in one aggregation pass.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (Greenwald-Khanna) keep
a bounded summary per group and merge partial summaries across tasks, so a group holding a
third of all rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoresh.operators.hierarchy import with_child_counts
from shoresh.operators.lookup import distinct_logged
from shoresh.operators.requests import LETTER_READ, ROOTS_VIEW

#: Relative standard error of the distinct-count sketches: well inside a 5 % bound.
DISTINCT_RSD = 0.01
#: Quantile accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_readers_per_letter(requests: DataFrame) -> DataFrame:
    """Signed-in readers (approximate) and requests (exact) per first code point of the target."""
    pages = requests.where(F.col("route").isin(ROOTS_VIEW, LETTER_READ) & F.col("username").isNotNull()
                           & F.col("target").isNotNull() & (F.col("target") != ""))
    return (pages.groupBy(F.substring("target", 1, 1).alias("initial"))
            .agg(F.approx_count_distinct("username", DISTINCT_RSD).cast("double").alias("n_readers"),
                 F.count(F.lit(1)).alias("n_requests")))


def heavy_targets(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Targets taking at least ``share`` of all requests.

    Counting per target is a partially aggregated ``groupBy``, which is exact and already
    bounded by the number of distinct targets, so no frequency sketch is needed.
    """
    total = requests.select(F.count(F.lit(1))).scalar()
    counts = (requests.where(F.col("target").isNotNull())
              .groupBy("target").agg(F.count(F.lit(1)).alias("n_requests")))
    return counts.where(F.col("n_requests") >= F.lit(share) * total)


def child_count_quantiles(roots: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of the per-row direct-child count, with the exact row count."""
    counted = with_child_counts(roots.select("root"), roots)
    summary = counted.agg(F.percentile_approx("root_count", list(quantiles), QUANTILE_ACCURACY).alias("v"),
                          F.count(F.lit(1)).alias("n_rows"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (summary.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z"), "n_rows")
            .select(F.col("z.q").alias("q"), F.col("z.value").cast("bigint").alias("value"), "n_rows"))


def distinct_names_per_day(attempts: DataFrame) -> DataFrame:
    """Approximate distinct tried names and exact distinct attempts per calendar day of ``ts``."""
    distinct = distinct_logged(attempts.select("attempt_id", "ts", "username"), "attempt_id")
    return (distinct.groupBy(F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("username", DISTINCT_RSD).cast("double").alias("n_names"),
                 F.count(F.lit(1)).alias("n_attempts")))
