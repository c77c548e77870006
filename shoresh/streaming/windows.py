"""Event-time windows over the logs, with late rows dropped by an exact per-row rule.

A row counts only when it was logged at most ``lateness`` after its window's end. The rule
looks at the row alone, so the streams keep no state: they land the rows that count, each with
its window, and the counts are taken when the landed table is read. The result is the same in
whatever order and however many at a time the log files arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoresh.operators import access
from shoresh.streaming.runner import event_time, wall_clock


def _counted(log: DataFrame, size_minutes: int, lateness_minutes: int) -> DataFrame:
    """The rows that count, with their ``window``."""
    window = F.window(event_time("ts"), f"{size_minutes} minutes")
    in_time = event_time("logged_at") <= F.col("window.end") + F.expr(f"INTERVAL {lateness_minutes} MINUTES")
    return log.withColumn("window", window).where(in_time)


def failed_login_rows(attempts: DataFrame, accounts: DataFrame, size_minutes: int = 10,
                      lateness_minutes: int = 60) -> DataFrame:
    """Failed logins with their tumbling window; an attempt logged twice is still there twice."""
    labelled = access.credential_status(_counted(attempts, size_minutes, lateness_minutes), accounts, distinct=False)
    return labelled.where(F.col("status") != access.OK).select("attempt_id", "username", "window")


def traffic_rows(requests: DataFrame, size_minutes: int = 60, lateness_minutes: int = 60) -> DataFrame:
    """Page requests with their window."""
    return _counted(requests, size_minutes, lateness_minutes).select("route", "username", "window")


def window_columns(df: DataFrame) -> list[Column]:
    """Window bounds as wall-clock ``timestamp_ntz`` columns."""
    return [wall_clock(F.col("window.start")).alias("window_start"),
            wall_clock(F.col("window.end")).alias("window_end")]


def failed_login_table(rows: DataFrame) -> DataFrame:
    """Failed logins per user name (NULL one group) and window, each attempt once."""
    counts = rows.distinct().groupBy("username", "window").agg(F.count(F.lit(1)).alias("n_failed"))
    return counts.select("username", *window_columns(counts), "n_failed")


def traffic_table(rows: DataFrame) -> DataFrame:
    """Requests, distinct readers and anonymous requests per route and window."""
    per_reader = rows.groupBy("route", "window", "username").agg(F.count(F.lit(1)).alias("count"))
    rolled = per_reader.groupBy("route", "window").agg(
        F.sum("count").alias("n_requests"),
        F.count("username").alias("n_readers"),
        F.coalesce(F.sum(F.when(F.col("username").isNull(), F.col("count"))), F.lit(0)).alias("n_anonymous"))
    return rolled.select("route", *window_columns(rolled), F.col("n_requests").cast("bigint"),
                         "n_readers", F.col("n_anonymous").cast("bigint"))
