"""Child counts kept current from a stream equal those of the table with all changes applied."""

import os

import duckdb
import pytest

from shoresh.plans import streams
from shoresh.streaming import counts
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck_rows, spark_rows


def expected(folder):
    con = duckdb.connect()
    for table in ("roots", "root_changes"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return duck_rows(con, streams.CHILD_COUNTS_LIVE_STREAM_SQL)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_one_run(spark, name):
    folder = os.path.join(data_dir(), name)
    assert_same_rows(spark_rows(streams.child_counts_live_stream(spark, folder)), expected(folder))


def test_interrupted_runs_apply_each_change_once(spark, small_folder, tmp_path, monkeypatch):
    """Many small batches, one run stopped between its two commits and one after both, and compactions."""
    monkeypatch.setattr(counts, "COMPACT_EVERY", 3)
    location, add, calls = str(tmp_path / "live"), counts._add, []

    def failing(table, *rest):
        calls.append(table)
        if len(calls) in (5, 12):
            raise RuntimeError("stopped for the test")
        add(table, *rest)

    monkeypatch.setattr(counts, "_add", failing)
    # Without this, a log this small lands as one file and streams as one batch.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            with pytest.raises(Exception, match="stopped for the test"):
                streams.child_counts_live_stream(spark, small_folder, location, files_per_trigger=1)
        for _ in range(2):
            found = streams.child_counts_live_stream(spark, small_folder, location, files_per_trigger=1)
            assert_same_rows(spark_rows(found), expected(small_folder))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
