"""The versioned JSON-lines table and JSON document files on storage."""

import pytest
from pyspark.sql import functions as F

from shoresh.schemas import ROOT_COLUMNS, USERS
from shoresh.sources.json_table import CommitConflict, JsonTable
from shoresh.sources.raw_json import read_documents
from tests.helpers import assert_same_rows, spark_rows

ROWS = [(1, "ada", "pw-1", "admin"), (2, "בן", None, "registered"), (2, "בן", None, "registered"),
        (None, "𐤀 name", "", None)]


def test_round_trip_keeps_the_multiset(spark, tmp_path):
    table = JsonTable(spark, str(tmp_path / "users"), USERS)
    back = table.replace(spark.createDataFrame(ROWS, USERS))
    assert_same_rows(spark_rows(back), ROWS)
    again = table.replace(table.read())
    assert_same_rows(spark_rows(again), ROWS)
    assert table.version() == 2


def test_failed_write_leaves_old_table_readable(spark, tmp_path):
    table = JsonTable(spark, str(tmp_path / "users"), USERS)
    table.replace(spark.createDataFrame(ROWS, USERS))
    broken = table.read().withColumn("name", F.when(F.col("id") == 2, F.raise_error("disk full")).otherwise(F.col("name")))
    with pytest.raises(Exception):
        table.replace(broken)
    assert table.version() == 1
    assert_same_rows(spark_rows(table.read()), ROWS)


def test_stale_writer_is_refused(spark, tmp_path):
    table = JsonTable(spark, str(tmp_path / "users"), USERS)
    table.replace(spark.createDataFrame(ROWS, USERS))
    seen = table.version()
    table.replace(table.read().limit(1))
    with pytest.raises(CommitConflict):
        table.replace(table.read(), expected_version=seen)


def test_empty_table_reads_empty(spark, tmp_path):
    assert JsonTable(spark, str(tmp_path / "none"), USERS).read().count() == 0


def test_document_files(spark, tmp_path):
    folder = tmp_path / "docs"
    folder.mkdir()
    (folder / "a.json").write_text('[\n {"root": "אב", "parent": "א"},\n {"root": "אד", "parent": 5},\n 7\n]')
    (folder / "b.json").write_text('{"root": "בן", "parent": "ב", "extra": 1}\n')
    (folder / "c.json").write_text('{"root": "גם", "parent": "ג"}\n{"root": "גמל", "parent": "גם"}\n')
    records, quarantine = read_documents(spark, str(folder), ROOT_COLUMNS)
    got = sorted((r["root"], r["parent"]) for r in records.collect())
    assert got == [("אב", "א"), ("אד", None), ("בן", "ב")]
    assert [r["file_name"].rsplit("/", 1)[-1] for r in quarantine.collect()] == ["c.json"]


def test_retry_after_a_crash_mid_write(spark, tmp_path):
    table = JsonTable(spark, str(tmp_path / "users"), USERS)
    table.replace(spark.createDataFrame(ROWS, USERS))
    # A writer that died after writing rows but before committing leaves this behind.
    (tmp_path / "users" / "_versions" / "00000002-dead").mkdir(parents=True)
    (tmp_path / "users" / "_versions" / "00000002-dead" / "part-0.json").write_text('{"id": 99}\n')
    assert_same_rows(spark_rows(table.read()), ROWS)
    back = table.replace(table.read().where(F.col("id") == 1))
    assert spark_rows(back) == [(1, "ada", "pw-1", "admin")]
    assert table.version() == 2
