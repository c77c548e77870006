"""Session replay against a plain-Python time line, and SQL over the registered views."""

import bisect
from collections import defaultdict

from shoresh.plans import sessions
from shoresh.plans.accounts import check_credentials
from shoresh.sources.tables import read_table
from tests.helpers import assert_same_rows, duck_rows, spark_rows


def test_session_replay_matches_python(spark, folder):
    status = {r["attempt_id"]: r for r in check_credentials(spark, folder).collect()}
    attempts = {r["attempt_id"]: r for r in read_table(spark, folder, "login_attempts").collect()}
    logins = defaultdict(list)
    for aid, s in status.items():
        if s["status"] == "ok":
            logins[s["username"]].append((attempts[aid]["ts"], aid, s["role"]))
    for v in logins.values():
        v.sort()
    expected = []
    seen = set()
    for r in read_table(spark, folder, "access_requests").collect():
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        line = logins.get(r["username"], [])
        i = bisect.bisect_right(line, (r["ts"], float("inf"), ""))
        login = line[i - 1] if i else None
        role = login[2] if login else None
        if r["action"] in ("read", "create"):
            decision = "allowed"
        elif login is None:
            decision = "not_logged_in"
        elif r["action"] == "list":
            decision = "allowed"
        elif role != "admin":
            decision = "not_admin"
        else:
            decision = "allowed"
        expected.append((r["request_id"], r["ts"], r["username"], r["action"],
                         login[1] if login else None, login[0] if login else None, role, decision))
    assert_same_rows(spark_rows(sessions.session_role_replay(spark, folder)), expected)


def test_sql_over_views(spark, folder, duck):
    assert_same_rows(spark_rows(sessions.lexicon_sql_view(spark, folder)), duck_rows(duck, sessions.LEXICON_SQL_VIEW_SQL))
    bound = sessions.lexicon_sql_view(spark, folder, "SELECT count(*) AS n FROM users WHERE role = :role",
                                      args={"role": "admin"})
    assert bound.first()["n"] == duck.sql("SELECT count(*) FROM accounts WHERE role = 'admin'").fetchall()[0][0]
