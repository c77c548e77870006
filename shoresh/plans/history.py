"""Jobs that answer logged logins, actions and pages from the tables as they stood at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.operators import access, history
from shoresh.plans.maintenance import valid_account_changes, valid_root_changes
from shoresh.schemas import ROOT_COLUMNS, USER_COLUMNS
from shoresh.session import checkpointed
from shoresh.sources.tables import read_table


def _account_states(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = valid_account_changes(read_table(spark, folder, "account_changes"))
    intervals = history.row_intervals(read_table(spark, folder, "accounts"), valid, "id", USER_COLUMNS)
    return checkpointed(history.name_states(checkpointed(intervals)))


def login_audit_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every login attempt judged by the users table of its moment: unknown user, wrong password or ok, with the role."""
    return history.login_audit(read_table(spark, folder, "login_attempts"), _account_states(spark, folder))


def stale_session_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Actions let through by the role a session began with, which the users table would have refused by then.

    A session begins with a successful login and ends with the name's next login or logout.
    """
    accounts = _account_states(spark, folder)
    logins = history.login_audit(read_table(spark, folder, "login_attempts"), accounts).where(F.col("status") == access.OK)
    sessions = checkpointed(history.sessions(logins, read_table(spark, folder, "logouts")))
    return history.stale_actions(read_table(spark, folder, "access_requests"), sessions, accounts)


def login_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every login session with the failed tries before it, how it ended, and its pages and actions, so that break-ins show."""
    return history.login_sessions(*[read_table(spark, folder, name) for name in (
        "login_attempts", "logouts", "access_requests", "browse_requests", "accounts")])


def browse_log_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged lexicon page served from the roots table as it stood at that moment."""
    valid, _ = valid_root_changes(read_table(spark, folder, "root_changes"))
    intervals = history.row_intervals(read_table(spark, folder, "roots"), valid, "root", ROOT_COLUMNS)
    letters = read_table(spark, folder, "letters")
    steps = checkpointed(history.page_steps(letters, checkpointed(intervals.select("root", "parent", "since", "until"))))
    return history.pages_as_of(read_table(spark, folder, "browse_requests"), letters, steps)


# What the jobs above return, in DuckDB's SQL: every row's interval, then each log joined to the rows of its moment.
_ROW_INTERVALS = """
valid AS (SELECT * FROM account_changes WHERE op IN ('create', 'update', 'delete') AND id IS NOT NULL
          AND (op = 'delete' OR (name IS NOT NULL AND password IS NOT NULL AND role IS NOT NULL))
          AND NOT (op <> 'create' AND id = -1)),
intervals AS (
  SELECT a.name, a.password, a.role, TIMESTAMP '0001-01-01' AS since,
         (SELECT min(ts) FROM valid v WHERE v.id = a.id AND v.op <> 'create') AS until
  FROM (SELECT DISTINCT id, name, password, role FROM accounts) a
  UNION ALL
  SELECT name, password, role, ts, CASE WHEN id <> -1 THEN later END
  FROM (SELECT *, min(CASE WHEN op <> 'create' THEN ts END)
                  OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later FROM valid) c
  WHERE op <> 'delete'),
attempts AS (SELECT DISTINCT attempt_id, ts, username, password FROM login_attempts),
audit AS (
  SELECT a.attempt_id, a.ts, a.username,
         CASE WHEN count(i.since) <> 1 THEN 'user_not_found' WHEN a.password = min(i.password) THEN 'ok'
              ELSE 'incorrect_password' END AS status, min(i.role) AS role
  FROM attempts a LEFT JOIN intervals i ON i.name = a.username AND i.since <= a.ts AND (i.until IS NULL OR i.until > a.ts)
  GROUP BY a.attempt_id, a.ts, a.username, a.password)
"""

LOGIN_AUDIT_AS_OF_SQL = f"""
WITH {_ROW_INTERVALS}
SELECT attempt_id, ts, username, status, CASE WHEN status = 'ok' THEN role END AS role FROM audit
"""

STALE_SESSION_ACTIONS_SQL = f"""
WITH {_ROW_INTERVALS},
turns AS (SELECT username, ts, 1 AS login, attempt_id, role FROM audit WHERE status = 'ok'
          UNION ALL SELECT DISTINCT username, ts, 0, NULL, NULL FROM logouts),
spans AS (SELECT *, lead(ts) OVER (PARTITION BY username ORDER BY ts, login, attempt_id) AS ends FROM turns),
requests AS (SELECT DISTINCT request_id, ts, username, action FROM access_requests),
held AS (
  SELECT r.request_id, r.ts, r.username, r.action, count(i.since) AS n, min(i.role) AS role
  FROM requests r LEFT JOIN intervals i ON i.name = r.username AND i.since <= r.ts AND (i.until IS NULL OR i.until > r.ts)
  GROUP BY r.request_id, r.ts, r.username, r.action),
now AS (SELECT *, n = 1 AND username <> '' AS known, CASE WHEN n = 1 THEN role END AS current_role FROM held)
SELECT n.request_id, n.ts, n.username, n.action, s.ts AS login_ts, s.role AS session_role, n.current_role,
       CASE WHEN n.known THEN 'not_admin' ELSE 'not_logged_in' END AS current_decision
FROM now n JOIN spans s ON s.username = n.username AND s.login = 1 AND s.ts <= n.ts AND (s.ends IS NULL OR s.ends > n.ts)
WHERE coalesce(n.action, '') NOT IN ('read', 'create')
  AND (coalesce(n.action, '') = 'list' OR coalesce(s.role, '') = 'admin')
  AND NOT (n.known AND (coalesce(n.action, '') = 'list' OR coalesce(n.current_role, '') = 'admin'))
"""

LOGIN_SESSIONS_SQL = """
WITH names AS (SELECT name, count(*) AS n, min(password) AS password, min(role) AS role FROM accounts GROUP BY name),
tries AS (SELECT a.attempt_id, a.ts, a.username, coalesce(n.n = 1 AND a.password = n.password, false) AS ok, n.role
          FROM (SELECT DISTINCT attempt_id, ts, username, password FROM login_attempts WHERE username IS NOT NULL) a
               LEFT JOIN names n ON n.name = a.username),
turns AS (SELECT username, ts, 1 AS login, attempt_id, role FROM tries WHERE ok
          UNION ALL SELECT DISTINCT username, ts, 0, NULL, NULL FROM logouts),
spans AS (SELECT *, lead(ts) OVER w AS ends, lead(login) OVER w AS next_login FROM turns WINDOW w AS (PARTITION BY username ORDER BY ts, login, attempt_id)),
opened AS (SELECT * FROM spans WHERE login = 1),
failures AS (SELECT *, sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (PARTITION BY username ORDER BY ts, attempt_id) AS so_far FROM tries),
failed AS (SELECT attempt_id, so_far - coalesce(lag(so_far) OVER (PARTITION BY username ORDER BY ts, attempt_id), 0) AS n FROM failures WHERE ok),
pages AS (SELECT o.attempt_id, count(*) AS n FROM opened o JOIN browse_requests b ON b.username = o.username AND b.ts >= o.ts
          AND (o.ends IS NULL OR b.ts < o.ends) GROUP BY o.attempt_id),
acts AS (SELECT o.attempt_id, count(*) AS n, count(*) FILTER (WHERE coalesce(r.action, '') IN ('read', 'create', 'list') OR coalesce(o.role, '') = 'admin') AS allowed
         FROM opened o JOIN (SELECT DISTINCT request_id, ts, username, action FROM access_requests) r
              ON r.username = o.username AND r.ts >= o.ts AND (o.ends IS NULL OR r.ts < o.ends) GROUP BY o.attempt_id)
SELECT o.attempt_id AS login_attempt_id, o.username, o.ts AS login_ts, o.role AS session_role, o.ends AS end_ts,
       CASE o.next_login WHEN 1 THEN 'login' WHEN 0 THEN 'logout' END AS ended_by, f.n::BIGINT AS n_failed_before,
       coalesce(p.n, 0) AS n_pages, coalesce(a.allowed, 0) AS n_allowed, coalesce(a.n - a.allowed, 0) AS n_refused
FROM opened o JOIN failed f USING (attempt_id) LEFT JOIN pages p USING (attempt_id) LEFT JOIN acts a USING (attempt_id)
"""
