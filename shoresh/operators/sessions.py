"""Replay web sessions: judge each action by the role the actor's own latest login granted.

A session starts with a successful login; an action belongs to the latest successful
login of the same user name at or before it. This is an as-of join. It is split by
(user name, hour) so that a name holding a third of all rows still spreads over many
tasks: within an hour a window carries the last login forward, and a per-name table with
at most one row per hour of the log's time span supplies the login carried over from
earlier hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoresh.operators import access
from shoresh.operators.lookup import distinct_logged


def session_roles(attempts: DataFrame, requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every distinct request with the attempt id, time and role of the login it rides on."""
    labelled = access.credential_status(attempts.select("attempt_id", "ts", "username", "password"), accounts)
    logins = (labelled.where(F.col("status") == access.OK)
              .select("username", F.date_trunc("hour", "ts").alias("_hour"),
                      F.struct("ts", "attempt_id", F.col("granted_role").alias("role")).alias("login")))
    acts = distinct_logged(requests, "request_id").withColumn("_hour", F.date_trunc("hour", "ts"))

    # Within an hour: logins and actions in one time line per (name, hour); a login at the
    # same instant as an action comes first. Actions carry their columns through the
    # window, so nothing is joined back.
    login_type = logins.schema["login"].dataType
    act_columns = ["request_id", "action", "target_id"]
    events = (logins.select("username", "_hour", F.col("login.ts").alias("ts"), F.lit(0).alias("_kind"),
                            "login", *[F.lit(None).cast(acts.schema[c].dataType).alias(c) for c in act_columns])
              .unionByName(acts.where(F.col("username").isNotNull())
                           .select("username", "_hour", "ts", F.lit(1).alias("_kind"),
                                   F.lit(None).cast(login_type).alias("login"), *act_columns)))
    line = (Window.partitionBy("username", "_hour").orderBy("ts", "_kind", F.col("login.attempt_id"))
            .rowsBetween(Window.unboundedPreceding, 0))
    timed = (events.withColumn("_same_hour", F.last("login", ignorenulls=True).over(line))
             .where(F.col("_kind") == 1).drop("_kind", "login"))

    # Across hours: per name, one row per hour with logins or actions; the window carries
    # the last login of the latest earlier hour forward.
    hourly = logins.groupBy("username", "_hour").agg(F.max("login").alias("_hour_last"))
    act_hours = acts.select("username", "_hour").distinct()
    no_login = F.lit(None).cast(hourly.schema["_hour_last"].dataType)
    hours = hourly.unionByName(act_hours.join(hourly, ["username", "_hour"], "left_anti")
                               .withColumn("_hour_last", no_login))
    before = Window.partitionBy("username").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (hours.withColumn("_earlier", F.last("_hour_last", ignorenulls=True).over(before))
               .join(act_hours, ["username", "_hour"], "left_semi").select("username", "_hour", "_earlier"))

    named = timed.join(earlier, ["username", "_hour"], "left")
    login = F.coalesce(F.col("_same_hour"), F.col("_earlier"))
    sessions = named.select("request_id", "ts", "username", "action", "target_id",
                            login.getField("attempt_id").alias("login_attempt_id"),
                            login.getField("ts").alias("login_ts"),
                            login.getField("role").alias("session_role"))
    anonymous = acts.where(F.col("username").isNull()).select(
        "request_id", "ts", "username", "action", "target_id",
        *[F.lit(None).cast(login_type[f].dataType).alias(name)
          for f, name in (("attempt_id", "login_attempt_id"), ("ts", "login_ts"), ("role", "session_role"))])
    return sessions.unionByName(anonymous)


def replay_decisions(attempts: DataFrame, requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Decide each action by its session: open actions pass, 'list' needs a session,
    the rest need a session whose login granted exactly 'admin'."""
    roles = session_roles(attempts, requests, accounts)
    in_session = F.col("login_attempt_id").isNotNull()
    is_admin = in_session & F.coalesce(F.col("session_role") == access.ADMIN_ROLE, F.lit(False))
    action = F.col("action")
    decision = (F.when(action.isin(*access.OPEN_ACTIONS), F.lit(access.ALLOWED))
                 .when(~in_session, F.lit(access.NOT_LOGGED_IN))
                 .when(action.isin(*access.LOGIN_ACTIONS), F.lit(access.ALLOWED))
                 .when(~is_admin, F.lit(access.NOT_ADMIN))
                 .otherwise(F.lit(access.ALLOWED)))
    return roles.select("request_id", "ts", "username", "action", "login_attempt_id", "login_ts",
                        "session_role", decision.alias("decision"))
