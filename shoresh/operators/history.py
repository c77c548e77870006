"""A keyed table as it stood at any moment, and the pages and account checks that depend on it.

Changes have a caller's order, ``seq``, and a time, ``ts``, which may disagree. At a moment only the
changes made by then count, applied in ``seq`` order. A stored row is therefore there from its own
time until the first update or delete of its key with a higher ``seq``, whenever that was requested:
if that came earlier, the row was never there. Each row's validity is one interval, and nothing has
to be replayed moment by moment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoresh.operators import access, keyed
from shoresh.operators.hierarchy import prefixes
from shoresh.operators.lookup import distinct_logged
from shoresh.operators.requests import asked_pages, page_figures
from shoresh.operators.running import as_of, running, sum_as_of
from shoresh.session import checkpointed

#: Changes of one key that a task takes together, by their ``seq``.
SEQ_BUCKET = 100_000
#: When the rows of the original table began.
START = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def row_intervals(stored: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Every row the table ever held, with the times ``since`` (included) and ``until`` (excluded, NULL if still there).

    ``stored`` is the original table, whose distinct rows count. ``changes`` holds valid changes
    with ``seq``, ``ts``, ``op`` and ``columns``. Creates that ask for a generated key are rows no
    change can name, so they stay.
    """
    asking = keyed.asks_for_key(changes, key)
    replacing = F.when(F.col("op") != keyed.CREATE, F.col("ts"))
    first = changes.groupBy(key).agg(F.min(replacing).alias("until"))
    original = stored.select(*columns).distinct().join(first, key, "left").select(*columns, F.expr(START).alias("since"), "until")
    named = changes.where(~asking).select("seq", "ts", "op", *columns)
    later = running(named, key, [F.desc("seq")], F.floor(-F.col("seq") / SEQ_BUCKET), {"until": ("min", replacing)}, with_current=False)
    changed = later.where(F.col("op") != keyed.DELETE).select(*columns, F.col("ts").alias("since"), "until")
    asked = changes.where(asking).select(*columns, F.col("ts").alias("since"), F.lit(None).cast("timestamp_ntz").alias("until"))
    return original.unionByName(changed).unionByName(asked).where(F.col("until").isNull() | (F.col("until") > F.col("since")))


def name_states(intervals: DataFrame) -> DataFrame:
    """(name, account): at every moment a name's rows change, how many hold it and, if one does, its password and role.

    The one row is found without keeping the open rows: each row's hash enters an exclusive or when
    the row comes and again when it goes, so what is left over a single row is that row's hash.
    """
    rows = intervals.where(F.col("name").isNotNull()).withColumn("_row", F.xxhash64("id", "name", "password", "role"))
    comes = rows.select("name", F.col("since").alias("ts"), F.lit(1).alias("_n"), "_row")
    goes = rows.where(F.col("until").isNotNull()).select("name", F.col("until").alias("ts"), F.lit(-1).alias("_n"), "_row")
    steps = checkpointed(comes.unionByName(goes).groupBy("name", "ts").agg(F.sum("_n").alias("_n"), F.bit_xor("_row").alias("_row")))
    held = running(steps, "name", ["ts"], F.date_trunc("hour", "ts"), {"n": ("sum", F.col("_n")), "row": ("xor", F.col("_row"))})
    content = rows.select("name", F.col("_row").alias("row"), "password", "role").distinct()
    single = held.select("name", "ts", "n", F.when(F.col("n") == 1, F.col("row")).alias("row")).join(content, ["name", "row"], "left")
    return single.select("name", F.struct("ts", "n", "password", "role").alias("account"))


def page_steps(letters: DataFrame, intervals: DataFrame) -> DataFrame:
    """(asked, ts, n): by how much the answer to everything a page can ask about changes, and when.

    ``asked`` is a struct of kind and key as in ``requests.page_answers``. ``intervals`` are those of
    the roots table; letters never change.
    """
    def steps(rows: DataFrame, kind: str, key: str) -> DataFrame:
        return rows.select(F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key")).alias("asked"), "ts", "n")

    turns = F.array(F.struct(F.col("since").alias("ts"), F.lit(1).alias("n")), F.struct(F.col("until").alias("ts"), F.lit(-1).alias("n")))
    moves = intervals.select("root", "parent", F.explode(turns).alias("_turn")).select("root", "parent", "_turn.*").where("ts IS NOT NULL")
    listed = checkpointed(prefixes(moves, ["parent", "ts", "n"]).groupBy(F.struct("prefix", "parent").alias("under"), "ts").agg(F.sum("n").alias("n")))
    # A parent counts under a prefix from its first row there until its last one goes.
    held = running(listed, "under", ["ts"], F.date_trunc("hour", "ts"), {"held": ("sum", F.col("n"))})
    parents = held.select("under.prefix", "ts", ((F.col("held") > 0).cast("long") - (F.col("held") - F.col("n") > 0).cast("long")).alias("n"))
    always = letters.select("letter", F.expr(START).alias("ts"), F.lit(1).alias("n"))
    changes = (steps(listed.select("under.prefix", "ts", "n"), "prefix", "prefix").unionByName(steps(parents.where("n <> 0"), "root_counts", "prefix"))
               .unionByName(steps(moves, "parent", "parent")).unionByName(steps(moves, "root", "root")).unionByName(steps(always, "letter", "letter")))
    return changes.groupBy("asked", "ts").agg(F.sum("n").alias("n")).where("n <> 0")


def pages_as_of(requests: DataFrame, letters: DataFrame, steps: DataFrame) -> DataFrame:
    """Every logged page served from the lexicon of its moment, given the steps of :func:`page_steps`."""
    asks = asked_pages(requests).select("request_id", "ts", "route", "valid", F.when(F.col("_kind").isNotNull(), F.struct(
        F.col("_kind").alias("kind"), F.col("_key").alias("key"))).alias("asked"))
    return sum_as_of(asks, steps, "asked", "n").select("request_id", "ts", "route", *page_figures(F.col("n"), letters))


def login_audit(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each distinct attempt with the status and role that the users table of its moment gives.

    ``accounts`` are the states of :func:`name_states`.
    """
    distinct = checkpointed(distinct_logged(attempts.select("attempt_id", "ts", "username", "password"), "attempt_id"))
    found = as_of(distinct.withColumnRenamed("username", "name"), accounts, "name", "account")
    stored = F.col("account.password")
    status = (F.when(F.coalesce(F.col("account.n"), F.lit(0)) != 1, F.lit(access.NOT_FOUND))
               .when(F.coalesce(F.col("password") == stored, F.lit(False)), F.lit(access.OK))
               .otherwise(F.lit(access.INCORRECT)))
    return (found.select("attempt_id", "ts", F.col("name").alias("username"), status.alias("status"), F.col("account.role").alias("role"))
            .withColumn("role", F.when(F.col("status") == access.OK, F.col("role"))))


def sessions(logins: DataFrame, logouts: DataFrame) -> DataFrame:
    """(name, session): the moments at which a name's session starts or ends.

    ``logins`` are those of :func:`login_audit` with status 'ok'. A logout at the moment of a login
    ends the session before it.
    """
    starts = logins.select(F.col("username").alias("name"), F.struct(
        "ts", F.lit(True).alias("open"), "attempt_id", "role").alias("session"))
    ends = logouts.select(F.col("username").alias("name"), F.struct(
        "ts", F.lit(False).alias("open"), F.lit(None).cast("long").alias("attempt_id"), F.lit(None).cast("string").alias("role")).alias("session"))
    return starts.unionByName(ends.distinct())


def decision(action, logged_in, role):
    """What the rules for actions on user records say for an actor, logged in or not, with ``role``."""
    is_admin = F.coalesce(role == access.ADMIN_ROLE, F.lit(False))
    return (F.when(action.isin(*access.OPEN_ACTIONS), F.lit(access.ALLOWED))
             .when(~logged_in, F.lit(access.NOT_LOGGED_IN))
             .when(action.isin(*access.LOGIN_ACTIONS) | is_admin, F.lit(access.ALLOWED))
             .otherwise(F.lit(access.NOT_ADMIN)))


def stale_actions(requests: DataFrame, name_sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct requests that the actor's session allows although the users table of that moment doesn't."""
    distinct = checkpointed(distinct_logged(requests.select("request_id", "ts", "username", "action"), "request_id"))
    in_sessions = checkpointed(as_of(distinct.withColumnRenamed("username", "name"), name_sessions, "name", "session"))
    judged = as_of(in_sessions, accounts, "name", "account")
    in_session = F.coalesce(F.col("session.open"), F.lit(False))
    known = F.coalesce((F.col("account.n") == 1) & (F.col("name") != ""), F.lit(False))
    role = F.when(F.col("account.n") == 1, F.col("account.role"))
    out = judged.select(
        "request_id", "ts", F.col("name").alias("username"), "action", F.col("session.ts").alias("login_ts"),
        F.col("session.role").alias("session_role"), role.alias("current_role"),
        decision(F.col("action"), known, role).alias("current_decision"),
        decision(F.col("action"), in_session, F.col("session.role")).alias("_session_decision"))
    return out.where((F.col("_session_decision") == access.ALLOWED) & (F.col("current_decision") != access.ALLOWED)).drop("_session_decision")


def login_sessions(attempts: DataFrame, logouts: DataFrame, requests: DataFrame, pages: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row for each successful login: the failed tries before it, how its session ended, and what happened in it.

    A session ends with the name's next login or logout; its end isn't part of it. ``accounts`` is
    the users table that decides which logins succeed.
    """
    labelled = access.credential_status(attempts.select("attempt_id", "ts", "username", "password"), accounts)
    tries = checkpointed(labelled.where(F.col("username").isNotNull()).select(
        F.col("username").alias("name"), "ts", "attempt_id", F.col("status").alias("_status"), F.col("granted_role").alias("_role")))
    logins = tries.where(F.col("_status") == access.OK)
    turns = sessions(logins.withColumnsRenamed({"name": "username", "_role": "role"}), logouts.where(F.col("username").isNotNull()))

    # Looking ahead is a running minimum from the last moment to the first.
    hours_back = -F.unix_seconds(F.date_trunc("hour", "ts"))
    line = turns.select("name", F.col("session.ts").alias("ts"), "session")
    ends = running(line, "name", [F.desc("session")], hours_back, {"next": ("min", F.col("session"))}, with_current=False)
    opened = ends.where("session.open").select(
        F.col("session.attempt_id").alias("login_attempt_id"), F.col("name").alias("username"), F.col("session.ts").alias("login_ts"),
        F.col("session.role").alias("session_role"), F.col("next.ts").alias("end_ts"),
        F.when(F.col("next.open"), F.lit("login")).when(~F.col("next.open"), F.lit("logout")).alias("ended_by"))
    opens = F.when(F.col("_status") == access.OK, F.struct("ts", "attempt_id"))
    ahead = running(tries, "name", [F.desc("ts"), F.desc("attempt_id")], hours_back, {"opened": ("min", opens)})
    failed = (ahead.where((F.col("_status") != access.OK) & F.col("opened").isNotNull())
              .groupBy(F.col("opened.attempt_id").alias("_login")).agg(F.count(F.lit(1)).alias("n_failed_before")))

    def within(log: DataFrame, *figures) -> DataFrame:
        found = as_of(log.withColumnRenamed("username", "name"), turns, "name", "session").where("session.open")
        return found.groupBy(F.col("session.attempt_id").alias("_login")).agg(*figures)

    allowed = decision(F.col("action"), F.lit(True), F.col("session.role")) == access.ALLOWED
    seen = within(pages.select("ts", "username"), F.count(F.lit(1)).alias("n_pages"))
    acted = within(checkpointed(distinct_logged(requests.select("request_id", "ts", "username", "action"), "request_id")),
                   F.count_if(allowed).alias("n_allowed"), F.count_if(~allowed).alias("n_refused"))
    for part in (failed, seen, acted):
        opened = opened.join(part, F.col("login_attempt_id") == F.col("_login"), "left").drop("_login")
    return opened.fillna(0, ["n_failed_before", "n_pages", "n_allowed", "n_refused"])
