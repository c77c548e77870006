"""Jobs over the users table and the account audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.operators import access
from shoresh.schemas import USER_COLUMNS, USERS
from shoresh.sources.json_table import current_table
from shoresh.sources.tables import read_table


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accounts").select(*USER_COLUMNS)


def users_list(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Distinct full rows in id order, then without the password column.

    ``location`` names a stored users table to list instead, once a job has written one.
    """
    return access.list_users(current_table(spark, folder, "accounts", location, USERS))


def admin_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users rows whose stored role is exactly 'admin'; duplicates kept, no password."""
    return _accounts(spark, folder).where(F.col("role") == access.ADMIN_ROLE).select("id", "name", "role")


def ambiguous_user_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names held by two or more rows, which a name lookup cannot resolve."""
    return (_accounts(spark, folder).where(F.col("name").isNotNull())
            .groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids"))
            .where(F.col("n_rows") >= 2))


def next_id(spark: SparkSession, folder: str) -> DataFrame:
    """The largest stored id plus one, 1 for a table without ids."""
    return _accounts(spark, folder).agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("next_id"))


def accounts_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every users row with the number of logged actions aimed at its id."""
    counts = (read_table(spark, folder, "access_requests").where(F.col("target_id").isNotNull())
              .groupBy("target_id").agg(F.count(F.lit(1)).alias("n_requests")))
    joined = _accounts(spark, folder).join(counts, F.col("id") == F.col("target_id"), "left")
    return joined.select("id", "name", "role",
                         F.coalesce("n_requests", F.lit(0).cast("bigint")).alias("n_requests"))


def check_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every distinct logged login attempt against the users table."""
    return access.check_credentials(read_table(spark, folder, "login_attempts"), _accounts(spark, folder))


def check_permissions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every distinct logged action on user records against the users table."""
    return access.check_permissions(read_table(spark, folder, "access_requests"), _accounts(spark, folder))


def credential_outcomes_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Login outcomes per tried user name, exposing brute-forced and unknown names."""
    return access.credential_outcomes_by_name(read_table(spark, folder, "login_attempts"),
                                              _accounts(spark, folder))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per tried or acting user name: successful and failed logins, actions, denied actions."""
    return access.activity_by_name(read_table(spark, folder, "login_attempts"),
                                   read_table(spark, folder, "access_requests"), _accounts(spark, folder))


def permission_outcomes_by_action(spark: SparkSession, folder: str) -> DataFrame:
    """Access decisions per requested action value."""
    return access.permission_outcomes_by_action(read_table(spark, folder, "access_requests"),
                                                _accounts(spark, folder))


# Oracle SQL (DuckDB dialect) stating what the jobs above return.
USERS_LIST_SQL = """
SELECT id, name, role FROM (SELECT DISTINCT id, name, password, role FROM accounts)
ORDER BY id ASC NULLS FIRST, name ASC NULLS FIRST, role ASC NULLS FIRST
"""

ADMIN_USERS_SQL = "SELECT id, name, role FROM accounts WHERE role = 'admin'"

AMBIGUOUS_USER_NAMES_SQL = """
SELECT name, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM accounts
WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
"""

NEXT_ID_SQL = "SELECT coalesce(max(id), 0) + 1 AS next_id FROM accounts"

ACCOUNTS_REQUEST_COUNTS_SQL = """
SELECT a.id, a.name, a.role, coalesce(c.n, 0) AS n_requests
FROM accounts a LEFT JOIN (SELECT target_id, count(*) AS n FROM access_requests GROUP BY target_id) c
  ON a.id = c.target_id
"""

_NAMES = """(SELECT name, count(*) AS c, min(password) AS pw, min(role) AS role FROM accounts
             WHERE name IS NOT NULL GROUP BY name)"""

_CREDENTIALS = f"""
SELECT a.attempt_id, a.username, a.ts,
       CASE WHEN coalesce(g.c, 0) <> 1 THEN 'user_not_found'
            WHEN a.password IS NULL OR g.pw IS NULL OR a.password <> g.pw THEN 'incorrect_password'
            ELSE 'ok' END AS status, g.role
FROM (SELECT DISTINCT attempt_id, ts, username, password FROM login_attempts) a
     LEFT JOIN {_NAMES} g ON a.username = g.name
"""

CHECK_CREDENTIALS_SQL = f"""
SELECT attempt_id, username, status, CASE WHEN status = 'ok' THEN role END AS role
FROM ({_CREDENTIALS}) s
"""

CREDENTIAL_OUTCOMES_BY_NAME_SQL = f"""
SELECT username, count(*) AS n_attempts, count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'incorrect_password') AS n_incorrect,
       count(*) FILTER (WHERE status = 'user_not_found') AS n_not_found,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({_CREDENTIALS}) s GROUP BY username
"""

_DECISIONS = f"""
SELECT request_id, username, action, target_id,
       CASE WHEN action IN ('read', 'create') THEN 'allowed'
            WHEN NOT logged_in THEN 'not_logged_in'
            WHEN action = 'list' THEN 'allowed'
            WHEN NOT is_admin THEN 'not_admin'
            ELSE 'allowed' END AS decision,
       logged_in AND EXISTS (SELECT 1 FROM accounts x WHERE x.id = d.target_id
                             AND x.name = d.username) AS is_self
FROM (SELECT r.*, coalesce(r.username <> '' AND g.c = 1, false) AS logged_in,
             coalesce(r.username <> '' AND g.c = 1 AND g.role = 'admin', false) AS is_admin
      FROM (SELECT DISTINCT request_id, username, action, target_id FROM access_requests) r
           LEFT JOIN {_NAMES} g ON r.username = g.name) d
"""

CHECK_PERMISSIONS_SQL = f"SELECT request_id, username, action, decision, is_self FROM ({_DECISIONS}) s"

PERMISSION_OUTCOMES_BY_ACTION_SQL = f"""
SELECT action, count(*) AS n_requests, count(*) FILTER (WHERE decision = 'allowed') AS n_allowed,
       count(*) FILTER (WHERE decision = 'not_admin') AS n_not_admin,
       count(*) FILTER (WHERE decision = 'not_logged_in') AS n_not_logged_in,
       count(*) FILTER (WHERE is_self) AS n_self
FROM ({_DECISIONS}) s GROUP BY action
"""

USER_ACTIVITY_SQL = f"""
WITH l AS (SELECT username, count(*) FILTER (WHERE status = 'ok') AS n_logins_ok,
                  count(*) FILTER (WHERE status <> 'ok') AS n_logins_failed, max(ts) AS last_login_ts
           FROM ({_CREDENTIALS}) s GROUP BY username),
a AS (SELECT username, count(*) AS n_actions, count(*) FILTER (WHERE decision <> 'allowed') AS n_denied
      FROM ({_DECISIONS}) d GROUP BY username)
SELECT coalesce(l.username, a.username) AS username, coalesce(l.n_logins_ok, 0) AS n_logins_ok,
       coalesce(l.n_logins_failed, 0) AS n_logins_failed, coalesce(a.n_actions, 0) AS n_actions,
       coalesce(a.n_denied, 0) AS n_denied, l.last_login_ts
FROM l FULL OUTER JOIN a ON l.username IS NOT DISTINCT FROM a.username
"""
