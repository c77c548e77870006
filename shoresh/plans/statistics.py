"""Jobs that estimate traffic and tree statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoresh.operators import sketches
from shoresh.sources.tables import read_table


def approx_distinct_readers_per_letter(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct signed-in readers per first letter of the target."""
    return sketches.distinct_readers_per_letter(read_table(spark, folder, "browse_requests"))


def approx_heavy_targets(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Targets taking at least ``share`` of all page requests."""
    return sketches.heavy_targets(read_table(spark, folder, "browse_requests"), share)


def approx_child_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of direct-child counts across roots."""
    return sketches.child_count_quantiles(read_table(spark, folder, "roots"))


def approx_distinct_names_tried(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct user names tried at login per day."""
    return sketches.distinct_names_per_day(read_table(spark, folder, "login_attempts"))
