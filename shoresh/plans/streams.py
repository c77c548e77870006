"""Streaming jobs run over the logs of a data folder until the available input is drained.

Each job streams its log table, writes to ``<location>/output`` with progress in
``<location>/checkpoint`` and returns the output table read back. Running it again with
the same ``location`` resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from shoresh.plans import accounts, maintenance
from shoresh.schemas import ROOT_COLUMNS, USER_COLUMNS, USERS
from shoresh.session import checkpointed, scratch_path
from shoresh.sources.json_table import TIMES, JsonTable
from shoresh.sources.tables import read_table
from shoresh.streaming import audits, changes, counts, ingest, windows
from shoresh.streaming.runner import log_stream, run, to_files


def _paths(spark: SparkSession, location: str | None, name: str) -> tuple[str, str]:
    base = (location or scratch_path(spark, name)).rstrip("/")
    return f"{base}/output", f"{base}/checkpoint"


def _land(spark: SparkSession, rows: DataFrame, location: str | None, name: str) -> DataFrame:
    output, checkpoint = _paths(spark, location, name)
    run(to_files(rows, output, checkpoint))
    return spark.read.schema(rows.schema).parquet(output)


def _accounts(spark, folder):
    """The users table as one fixed snapshot for the whole run: checkpointed at start, so
    every micro-batch joins the same rows even if the stored table changes meanwhile."""
    return checkpointed(read_table(spark, folder, "accounts").select(*USER_COLUMNS))


def login_audit_stream(spark: SparkSession, folder: str, location: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Audit login attempts as they arrive, each attempt once."""
    stream = log_stream(spark, folder, "login_attempts", files_per_trigger)
    return _land(spark, audits.login_audit(stream, _accounts(spark, folder)), location, "login_audit")


def access_audit_stream(spark: SparkSession, folder: str, location: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Decide logged actions on user records as they arrive, each request once."""
    stream = log_stream(spark, folder, "access_requests", files_per_trigger)
    return _land(spark, audits.access_audit(stream, _accounts(spark, folder)), location, "access_audit")


def browse_log_ingest_stream(spark: SparkSession, folder: str, location: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Land the page log as a table, each request exactly once."""
    stream = log_stream(spark, folder, "browse_requests", files_per_trigger)
    return _land(spark, ingest.browse_log(stream), location, "browse_log")


def login_attempts_dedup_ingest_stream(spark: SparkSession, folder: str, location: str | None = None,
                                       files_per_trigger: int | None = None) -> DataFrame:
    """Land login attempts as a table with copies removed."""
    stream = log_stream(spark, folder, "login_attempts", files_per_trigger)
    return _land(spark, ingest.login_attempts_deduplicated(stream), location, "login_attempts")


def failed_logins_windowed_stream(spark: SparkSession, folder: str, location: str | None = None,
                                  files_per_trigger: int | None = None) -> DataFrame:
    """Failed logins per user name in ten-minute windows; late rows dropped."""
    stream = log_stream(spark, folder, "login_attempts", files_per_trigger)
    rows = windows.failed_login_rows(stream, _accounts(spark, folder))
    return windows.failed_login_table(_land(spark, rows, location, "failed_logins"))


def browse_traffic_windowed_stream(spark: SparkSession, folder: str, location: str | None = None,
                                   files_per_trigger: int | None = None) -> DataFrame:
    """Page requests per route and hour, with readers and anonymous requests; late rows dropped."""
    stream = log_stream(spark, folder, "browse_requests", files_per_trigger)
    return windows.traffic_table(_land(spark, windows.traffic_rows(stream), location, "browse_traffic"))


def account_changes_stream_apply(spark: SparkSession, folder: str, location: str | None = None,
                                 files_per_trigger: int | None = None) -> DataFrame:
    """Merge the change log stream into the users table; returns the users table."""
    base = (location or scratch_path(spark, "users_stream")).rstrip("/")
    stream = log_stream(spark, folder, "account_changes", files_per_trigger)
    snapshot = _accounts(spark, folder)
    users = JsonTable(spark, f"{base}/users", USERS)
    log = JsonTable(spark, f"{base}/changes", stream.schema)
    rejected = StructType(stream.schema.fields + [StructField("reason", StringType())])
    quarantine = JsonTable(spark, f"{base}/quarantine", rejected)
    run(changes.merge_account_changes(stream, snapshot, users, log, quarantine, f"{base}/checkpoint"))
    if users.latest() is None:
        return snapshot.distinct()
    return users.read()


def child_counts_live_stream(spark: SparkSession, folder: str, location: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Child counts of the roots table, kept current from a stored log of changes that is read as a stream.

    The log is first stored in the order in which the changes were made. Running the job again at the
    same ``location`` goes on where it stopped.
    """
    base = (location or scratch_path(spark, "child_counts")).rstrip("/")
    edits = read_table(spark, folder, "root_changes")
    landed = JsonTable(spark, f"{base}/landed", edits.schema)
    if landed.latest() is None:
        landed.replace(edits.repartitionByRange("ts").sortWithinPartitions("ts"), expected_version=0)
    reader = spark.readStream.schema(landed.schema).options(**TIMES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    roots = checkpointed(read_table(spark, folder, "roots").select(*ROOT_COLUMNS).distinct().select("root", "parent"))
    stored = JsonTable(spark, f"{base}/counts", counts.DIFFERENCES)
    log = JsonTable(spark, f"{base}/changes", counts.CHANGES)
    quarantine = JsonTable(spark, f"{base}/quarantine", StructType(landed.schema.fields + [StructField("reason", StringType())]))
    run(counts.keep_child_counts(reader.json(landed.latest()["path"]), roots, stored, log, quarantine, f"{base}/checkpoint"))
    return counts.current_counts(stored.read())


# Oracle SQL (DuckDB dialect): what each job's output table holds once its input is drained.
LOGIN_AUDIT_STREAM_SQL = accounts.CHECK_CREDENTIALS_SQL
ACCESS_AUDIT_STREAM_SQL = accounts.CHECK_PERMISSIONS_SQL
ACCOUNT_CHANGES_STREAM_APPLY_SQL = maintenance.APPLY_ACCOUNT_CHANGES_SQL
BROWSE_LOG_INGEST_STREAM_SQL = "SELECT * FROM browse_requests"
CHILD_COUNTS_LIVE_STREAM_SQL = f"SELECT parent, count(*) AS root_count FROM ({maintenance.APPLY_ROOT_CHANGES_SQL}) t GROUP BY parent"
LOGIN_ATTEMPTS_DEDUP_INGEST_STREAM_SQL = "SELECT DISTINCT * FROM login_attempts"

FAILED_LOGINS_WINDOWED_STREAM_SQL = """
WITH g AS (SELECT name, count(*) AS c, min(password) AS pw FROM accounts
           WHERE name IS NOT NULL GROUP BY name),
a AS (SELECT DISTINCT attempt_id, ts, logged_at, username, password FROM login_attempts),
f AS (SELECT a.username, time_bucket(INTERVAL 10 MINUTE, a.ts) AS window_start, a.logged_at
      FROM a LEFT JOIN g ON a.username = g.name
      WHERE coalesce(g.c, 0) <> 1 OR a.password IS NULL OR g.pw IS NULL OR a.password <> g.pw)
SELECT username, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS n_failed
FROM f WHERE logged_at <= window_start + INTERVAL 70 MINUTE
GROUP BY username, window_start
"""

BROWSE_TRAFFIC_WINDOWED_STREAM_SQL = """
WITH r AS (SELECT route, username, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, logged_at
           FROM browse_requests)
SELECT route, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_requests,
       count(DISTINCT username) AS n_readers, count(*) FILTER (WHERE username IS NULL) AS n_anonymous
FROM r WHERE logged_at <= window_start + INTERVAL 2 HOUR
GROUP BY route, window_start
"""
