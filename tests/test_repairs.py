"""Stored tables, odd JSON, shuffled logs and skewed keys."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from shoresh.operators import access, graph
from shoresh.plans import accounts, lexicon, maintenance, streams
from shoresh.schemas import ROOTS, USERS
from shoresh.sources.json_table import JsonTable
from shoresh.sources.raw_json import parse_documents
from tests.helpers import assert_same_rows, duck_rows, spark_rows


def test_changes_build_on_the_stored_users(spark, small_folder, tmp_path):
    location = str(tmp_path / "users")
    inserted = maintenance.users_insert(spark, small_folder, location).count()
    deleted = maintenance.users_delete(spark, small_folder, location)
    assert deleted.count() > maintenance.users_delete(spark, small_folder).count()
    assert deleted.count() < inserted
    assert accounts.users_list(spark, small_folder, location=location).count() == deleted.distinct().count()


def test_roots_list_shows_the_stored_roots(spark, small_folder, tmp_path):
    location = str(tmp_path / "roots")
    stored = maintenance.roots_insert(spark, small_folder, location)
    assert lexicon.roots_list(spark, small_folder, location=location).count() == stored.count()


def test_unfinished_marker_is_no_version(spark, tmp_path):
    table = JsonTable(spark, str(tmp_path / "users"), USERS)
    rows = spark.createDataFrame([(1, "ada", "made-up", "admin")], USERS)
    table.replace(rows)
    (tmp_path / "users" / "_commits" / "draft-stopped").write_text("")
    assert table.read().count() == 1
    table.replace(rows.union(rows))
    assert table.version() == 2 and table.read().count() == 2


def test_stored_times_keep_microseconds(spark, small_folder, tmp_path):
    changes = spark.read.parquet(os.path.join(small_folder, "account_changes.parquet"))
    back = JsonTable(spark, str(tmp_path / "changes"), changes.schema).replace(changes)
    assert_same_rows(spark_rows(back), spark_rows(changes))


def test_repeated_json_keys_are_accepted(spark):
    # Made up: one of a hundred records repeats a key.
    records = ['{"root": "אב", "parent": "א", "parent": "ב"}'] + ['{"root": "אב", "parent": "א"}'] * 99
    files = spark.createDataFrame([Row(file_name="f", kind="roots", body="[" + ",".join(records) + "]")])
    found, quarantine = parse_documents(files, ROOTS.fieldNames())
    assert found.count() == 100 and quarantine.count() == 0


def test_oversized_json_is_set_aside(spark):
    """A text too large to be judged doesn't keep the other files (all made up) from loading."""
    files = spark.range(3).select(
        F.element_at(F.array(F.lit("small"), F.lit("bad"), F.lit("huge")), (F.col("id") + 1).cast("int")).alias("file_name"),
        F.when(F.col("id") == 0, F.lit('[{"root": "x"}]')).when(F.col("id") == 1, F.lit('[{"root"'))
         .otherwise(F.concat(F.lit('[{"root": "'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}]'))).alias("body"))
    records, quarantine = parse_documents(files, ["root"])
    assert spark_rows(records) == [("small", "x")]
    assert {(r["file_name"], r["reason"]) for r in quarantine.select("file_name", "reason").collect()} == {
        ("bad", "not_json"), ("huge", "too_large")}


@pytest.mark.parametrize("table,job,sql", [
    ("login_attempts", streams.failed_logins_windowed_stream, streams.FAILED_LOGINS_WINDOWED_STREAM_SQL),
    ("browse_requests", streams.browse_traffic_windowed_stream, streams.BROWSE_TRAFFIC_WINDOWED_STREAM_SQL)])
def test_windows_ignore_file_order(spark, folder, duck, tmp_path, table, job, sql):
    rows = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    shutil.copy(os.path.join(folder, "accounts.parquet"), tmp_path / "accounts.parquet")
    step = -(-rows.num_rows // 4)
    for i in range(4):
        pq.write_table(rows.slice(i * step, step), tmp_path / f"{table}-{i}.parquet")
    assert_same_rows(spark_rows(job(spark, str(tmp_path), str(tmp_path / "out"), files_per_trigger=1)), duck_rows(duck, sql))


def test_stream_reads_a_folder_of_part_files(spark, folder, duck, tmp_path):
    spark.read.parquet(os.path.join(folder, "login_attempts.parquet")).repartition(3).write.parquet(str(tmp_path / "login_attempts.parquet"))
    got = streams.login_attempts_dedup_ingest_stream(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(spark_rows(got), duck_rows(duck, streams.LOGIN_ATTEMPTS_DEDUP_INGEST_STREAM_SQL))


def test_root_that_is_its_own_parent_has_no_descendant(spark):
    roots = spark.createDataFrame([("אב", "א"), ("אב", "אב")], "root string, parent string")
    letters = spark.createDataFrame([("א",)], "letter string")
    rows = {r["node"]: r for r in graph.subtree_sizes(roots, letters).collect()}
    assert (rows["אב"]["n_descendants"], rows["אב"]["height"]) == (0, 0)
    assert (rows["א"]["n_descendants"], rows["א"]["height"]) == (1, 1)


def test_hot_user_name_is_split(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        names = F.when(F.col("id") % 2 == 0, "admin").otherwise(F.concat(F.lit("user"), F.col("id").cast("string")))
        attempts = spark.range(0, 60_000, 1, 8).select(F.col("id").alias("attempt_id"), names.alias("username"), F.lit("x").alias("password"))
        users = spark.range(1000).select("id", F.concat(F.lit("user"), F.col("id").cast("string")).alias("name"),
                                         F.lit("x").alias("password"), F.lit("registered").alias("role"))
        out = access.check_credentials(attempts, users)
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
