"""Account checks as batch audits: credentials of login attempts and permissions of actions.

A user name resolves only when exactly one accounts row holds it (exact text); the role is
that row's stored role, and only the exact text 'admin' is an administrator. Passwords are
compared but never returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoresh.operators.lookup import _KEY, _N, _ROW, distinct_logged, reduce_by_key, same_key

OK, INCORRECT, NOT_FOUND = "ok", "incorrect_password", "user_not_found"
ALLOWED, NOT_ADMIN, NOT_LOGGED_IN = "allowed", "not_admin", "not_logged_in"
#: Actions anyone may take, and the one that only needs a login; all others need 'admin'.
OPEN_ACTIONS = ("read", "create")
LOGIN_ACTIONS = ("list",)
ADMIN_ROLE = "admin"


def list_users(accounts: DataFrame) -> DataFrame:
    """Distinct full rows in id order, then without the password column."""
    return (accounts.distinct()
            .orderBy(F.col("id").asc_nulls_first(), F.col("name").asc_nulls_first(), F.col("role").asc_nulls_first())
            .select("id", "name", "role"))


def names_index(accounts: DataFrame) -> DataFrame:
    """One row per stored name: how many rows hold it and the smallest such row."""
    return reduce_by_key(accounts, "name", ["id", "password", "role"])


def credential_status(attempts: DataFrame, accounts: DataFrame, distinct: bool = True) -> DataFrame:
    """Label each distinct attempt 'user_not_found', 'incorrect_password' or 'ok', in that order.

    A NULL password on either side never matches; an empty one matches an empty one.
    Adds ``status`` and ``granted_role`` (the role on 'ok'); keeps the attempt's columns.
    ``distinct=False`` skips the de-duplication when the caller already did it.
    """
    if distinct:
        attempts = distinct_logged(attempts, "attempt_id")
    joined = attempts.join(names_index(accounts), same_key("username"), "left")
    stored = F.col(f"{_ROW}.password")
    given = F.col("password")
    status = (F.when(F.coalesce(F.col(_N), F.lit(0)) != 1, F.lit(NOT_FOUND))
               .when(given.isNull() | stored.isNull() | (given != stored), F.lit(INCORRECT))
               .otherwise(F.lit(OK)))
    return (joined.withColumn("status", status)
            .withColumn("granted_role", F.when(F.col("status") == OK, F.col(f"{_ROW}.role")))
            .drop(_KEY, _N, _ROW))


def check_credentials(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per distinct attempt: user name, status and the role granted on 'ok'."""
    out = credential_status(attempts.select("attempt_id", "username", "password"), accounts)
    return out.select("attempt_id", "username", "status", F.col("granted_role").alias("role"))


def permission_decision(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Decide each distinct request; adds ``decision``, ``is_self`` and ``logged_in``.

    NULL, empty, unknown and shared names are not logged in. ``is_self`` needs a login and
    an accounts row with ``id = target_id`` whose name is the actor's. A logged-in name is
    held by exactly one row, so that row's id decides it and one join of the log suffices.
    """
    distinct = distinct_logged(requests.select("request_id", "username", "action", "target_id"),
                               "request_id")
    joined = distinct.join(names_index(accounts), same_key("username"), "left")
    logged_in = F.coalesce((F.col("username") != "") & (F.col(_N) == 1), F.lit(False))
    is_admin = logged_in & F.coalesce(F.col(f"{_ROW}.role") == ADMIN_ROLE, F.lit(False))
    action = F.col("action")
    needs_login_only = action.isin(*LOGIN_ACTIONS)
    decision = (F.when(action.isin(*OPEN_ACTIONS), F.lit(ALLOWED))
                 .when(~logged_in, F.lit(NOT_LOGGED_IN))
                 .when(needs_login_only, F.lit(ALLOWED))
                 .when(~is_admin, F.lit(NOT_ADMIN))
                 .otherwise(F.lit(ALLOWED)))
    return (joined.withColumn("logged_in", logged_in)
            .withColumn("decision", decision)
            .withColumn("is_self", logged_in & F.coalesce(F.col(f"{_ROW}.id") == F.col("target_id"), F.lit(False)))
            .drop(_KEY, _N, _ROW))


def check_permissions(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per distinct request: actor, action, decision and whether it targets the actor."""
    out = permission_decision(requests, accounts)
    return out.select("request_id", "username", "action", "decision", "is_self")


def credential_outcomes_by_name(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attempts per tried name (NULL one group), split by outcome, with first and last time."""
    labelled = credential_status(attempts.select("attempt_id", "ts", "username", "password"), accounts)
    status = F.col("status")
    return labelled.groupBy("username").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(status == OK, 1)).alias("n_ok"),
        F.count(F.when(status == INCORRECT, 1)).alias("n_incorrect"),
        F.count(F.when(status == NOT_FOUND, 1)).alias("n_not_found"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def permission_outcomes_by_action(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Decisions per action value as logged (NULL one group), with self-targeting requests."""
    decided = permission_decision(requests, accounts)
    decision = F.col("decision")
    return decided.groupBy("action").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(decision == ALLOWED, 1)).alias("n_allowed"),
        F.count(F.when(decision == NOT_ADMIN, 1)).alias("n_not_admin"),
        F.count(F.when(decision == NOT_LOGGED_IN, 1)).alias("n_not_logged_in"),
        F.count(F.when(F.col("is_self"), 1)).alias("n_self"),
    )


def activity_by_name(attempts: DataFrame, requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per user name (exact text, NULL one group): login outcomes and action decisions.

    Both logs are summarised per name first, with partial aggregation, and only the two
    summaries are joined, so a name holding a third of a log costs one row per map task.
    """
    logins = credential_status(attempts.select("attempt_id", "ts", "username", "password"), accounts)
    login_side = logins.groupBy("username").agg(
        F.count(F.when(F.col("status") == OK, 1)).alias("n_logins_ok"),
        F.count(F.when(F.col("status") != OK, 1)).alias("n_logins_failed"),
        F.max("ts").alias("_last_login"))
    decided = permission_decision(requests, accounts)
    action_side = decided.groupBy(F.col("username").alias("_name")).agg(
        F.count(F.lit(1)).alias("n_actions"),
        F.count(F.when(F.col("decision") != ALLOWED, 1)).alias("n_denied"))
    joined = login_side.join(action_side, F.col("username").eqNullSafe(F.col("_name")), "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(F.coalesce("username", "_name").alias("username"),
                         *[F.coalesce(c, zero).alias(c) for c in
                           ("n_logins_ok", "n_logins_failed", "n_actions", "n_denied")],
                         F.col("_last_login").alias("last_login_ts"))
