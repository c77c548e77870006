"""Streaming jobs fed log files in arrival order, stopped and restarted, against batch answers."""

import os

import pyarrow.parquet as pq
import pytest

from shoresh.plans import streams
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("login_attempts", "logged_at", streams.login_audit_stream, streams.LOGIN_AUDIT_STREAM_SQL),
    ("access_requests", "ts", streams.access_audit_stream, streams.ACCESS_AUDIT_STREAM_SQL),
    ("browse_requests", "logged_at", streams.browse_log_ingest_stream, streams.BROWSE_LOG_INGEST_STREAM_SQL),
    ("login_attempts", "logged_at", streams.login_attempts_dedup_ingest_stream,
     streams.LOGIN_ATTEMPTS_DEDUP_INGEST_STREAM_SQL),
    ("login_attempts", "logged_at", streams.failed_logins_windowed_stream,
     streams.FAILED_LOGINS_WINDOWED_STREAM_SQL),
    ("browse_requests", "logged_at", streams.browse_traffic_windowed_stream,
     streams.BROWSE_TRAFFIC_WINDOWED_STREAM_SQL),
    ("account_changes", "ts", streams.account_changes_stream_apply, streams.ACCOUNT_CHANGES_STREAM_APPLY_SQL),
]


def _arrivals(duck, folder, table, order, parts):
    """Split a log into ``parts`` files in arrival order, as a live log would land them."""
    rows = duck.sql(f"SELECT * FROM read_parquet('{folder}/{table}.parquet') ORDER BY {order}").arrow()
    if hasattr(rows, "read_all"):
        rows = rows.read_all()
    step = -(-rows.num_rows // parts)
    return [rows.slice(i * step, step) for i in range(parts)]


@pytest.mark.parametrize("table,order,job,sql", CASES, ids=[c[2].__name__ for c in CASES])
def test_stream_restart_matches_batch(spark, folder, duck, tmp_path, table, order, job, sql):
    arrive = tmp_path / "arrive"
    arrive.mkdir()
    for name in ("accounts",):
        pq.write_table(pq.read_table(os.path.join(folder, f"{name}.parquet")), arrive / f"{name}.parquet")
    pieces = _arrivals(duck, folder, table, order, 4)
    location = str(tmp_path / "job")
    for i, piece in enumerate(pieces[:2]):
        pq.write_table(piece, arrive / f"{table}-{i:04d}.parquet")
    job(spark, str(arrive), location, files_per_trigger=1)
    for i, piece in enumerate(pieces[2:], start=2):
        pq.write_table(piece, arrive / f"{table}-{i:04d}.parquet")
    final = job(spark, str(arrive), location, files_per_trigger=1)
    assert_same_rows(spark_rows(final), duck_rows(duck, sql))


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/New_York"])
def test_windows_follow_wall_clock_in_any_session_zone(spark, folder, duck, tmp_path, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = spark_rows(streams.failed_logins_windowed_stream(spark, folder, str(tmp_path / "w")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(got, duck_rows(duck, streams.FAILED_LOGINS_WINDOWED_STREAM_SQL))
