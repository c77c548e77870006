"""Logins and actions judged by the users table of their moment, against SQL and a plain replay."""

import os
import random
from datetime import datetime, timedelta

import duckdb
import pytest

from shoresh.plans import browse_log, history, maintenance
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck_rows, spark_rows

JOBS = [(history.login_audit_as_of, history.LOGIN_AUDIT_AS_OF_SQL), (history.stale_session_actions, history.STALE_SESSION_ACTIONS_SQL),
        (history.login_sessions, history.LOGIN_SESSIONS_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, name, job, sql):
    folder = os.path.join(data_dir(), name)
    con = duckdb.connect()
    for table in ("accounts", "account_changes", "login_attempts", "access_requests", "logouts", "browse_requests"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    found = spark_rows(job(spark, folder))
    assert found
    assert_same_rows(found, duck_rows(con, sql))


def replayed(accounts, changes, moment):
    """The users table at ``moment``, one change at a time."""
    rows = sorted(set(accounts), key=repr)
    for seq, ts, op, *row in sorted(c for c in changes if c[1] <= moment):
        if op != "create":
            rows = [r for r in rows if r[0] != row[0]]
        if op != "delete":
            rows.append((f"new-{seq}" if row[0] == -1 else row[0], *row[1:]))
    return rows


def test_matches_a_replay_of_every_moment(spark, tmp_path):
    """Users, changes and logins made up for the test; order and time of the changes disagree."""
    draw = random.Random(1)
    start = datetime(2026, 1, 1)
    names, words = ["ada", "ben", "Ada", ""], ["x", "y"]

    def at():
        return start + timedelta(minutes=draw.randint(0, 300))

    accounts = [(draw.choice([None, *range(6)]), draw.choice([None, *names]), draw.choice([None, *words]), draw.choice(["admin", "user"]))
                for _ in range(8)] * 2
    changes = []
    for seq in range(60):
        op = draw.choice(["create", "update", "delete"])
        row = (None,) * 3 if op == "delete" else (draw.choice(names), draw.choice(words), draw.choice(["admin", "user"]))
        changes.append((seq, at(), op, draw.choice([-1, 7, 2]) if op == "create" else draw.randint(0, 7), *row))
    attempts = [(n, at(), draw.choice([None, *names, "unknown"]), draw.choice([None, *words])) for n in range(300)]
    tables = {
        "accounts": (accounts, "id long, name string, password string, role string"),
        "account_changes": (changes, "seq long, ts timestamp_ntz, op string, id long, name string, password string, role string"),
        "login_attempts": (attempts + attempts[:9], "attempt_id long, ts timestamp_ntz, username string, password string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = []
    for attempt_id, ts, username, password in attempts:
        held = [r for r in replayed(accounts, changes, ts) if r[1] == username and username is not None]
        status = "user_not_found" if len(held) != 1 else "ok" if password is not None and password == held[0][2] else "incorrect_password"
        expected.append((attempt_id, ts, username, status, held[0][3] if status == "ok" else None))
    assert {r[3] for r in expected} == {"user_not_found", "ok", "incorrect_password"}
    assert_same_rows(spark_rows(history.login_audit_as_of(spark, str(tmp_path))), expected)


def test_pages_of_a_moment(spark, small_folder, tmp_path):
    """Requests at a few moments are served like the whole log is from the table with the changes made by then."""
    con = duckdb.connect()
    for table in ("roots", "root_changes", "browse_requests", "letters"):
        con.execute(f"CREATE TABLE {table} AS SELECT * FROM read_parquet('{small_folder}/{table}.parquet')")
    moments = [r[0] for r in con.sql("SELECT quantile_disc(ts, [0.0, 0.3, 0.7, 1.0]) FROM root_changes").fetchall()][0]
    expected = []
    for moment in moments:
        con.execute("CREATE OR REPLACE TABLE all_changes AS SELECT * FROM read_parquet(?)", [f"{small_folder}/root_changes.parquet"])
        con.execute("CREATE OR REPLACE TABLE root_changes AS SELECT * FROM all_changes WHERE ts <= ?", [moment])
        con.execute(f"CREATE OR REPLACE TABLE roots AS SELECT * FROM read_parquet('{small_folder}/roots.parquet')")
        con.execute(f"CREATE OR REPLACE TABLE applied AS {maintenance.APPLY_ROOT_CHANGES_SQL}")
        con.execute("CREATE OR REPLACE TABLE roots AS SELECT * FROM applied")
        expected += [(r[0], moment, *r[1:]) for r in duck_rows(con, browse_log.SERVE_BROWSE_LOG_SQL)]
    requests = spark.read.parquet(f"{small_folder}/browse_requests.parquet").drop("ts")
    at = spark.createDataFrame([(m,) for m in moments], "ts timestamp_ntz")
    requests.join(at).write.parquet(str(tmp_path / "browse_requests.parquet"))
    for table in ("roots", "root_changes", "letters"):
        os.symlink(f"{small_folder}/{table}.parquet", tmp_path / f"{table}.parquet")
    assert_same_rows(spark_rows(history.browse_log_as_of(spark, str(tmp_path))), expected)
