"""Jobs that answer whole request logs with lookups of letters, roots and users.

``location`` names a stored table to look in instead of the one in ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.operators.hierarchy import with_child_counts
from shoresh.operators.lookup import _KEY, lookup, reduce_by_key, with_sentinel
from shoresh.operators.requests import LETTER_READ, ROOT_READ
from shoresh.schemas import COUNT, ROOTS, USERS
from shoresh.sources.json_table import current_table
from shoresh.sources.tables import read_table

LETTER_VALUES = ["glyph", "name", "meaning", "rationale"]
ROOT_VALUES = ["parent", "action", "object", "abstract", "definition"]
#: Record a missed root lookup carries in the legacy pages: the text 'NULL' and count -1.
ROOT_SENTINEL = {**{c: "NULL" for c in ROOT_VALUES}, COUNT: -1}


def _page_requests(spark: SparkSession, folder: str, route: str) -> DataFrame:
    return (read_table(spark, folder, "browse_requests")
            .where(F.col("route") == route).select("request_id", "target"))


def letter_lookup_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every letter page request with the letter's record and child count (any match)."""
    letters = read_table(spark, folder, "letters")
    keyed = with_child_counts(reduce_by_key(letters, "letter", LETTER_VALUES),
                              read_table(spark, folder, "roots"), key=_KEY, few_nodes=True)
    out = lookup(_page_requests(spark, folder, LETTER_READ), "target", letters, "letter",
                 LETTER_VALUES, "any", reduced=keyed)
    return out.select("request_id", "target", "found", *LETTER_VALUES,
                      F.when(F.col("found"), F.col(COUNT)).alias(COUNT))


def _root_lookup(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    roots = current_table(spark, folder, "roots", location, ROOTS)
    keyed = with_child_counts(reduce_by_key(roots, "root", ROOT_VALUES), roots, key=_KEY)
    out = lookup(_page_requests(spark, folder, ROOT_READ), "target", roots, "root",
                 ROOT_VALUES, "unique", reduced=keyed)
    return out.withColumn(COUNT, F.when(F.col("found"), F.col(COUNT)))


def root_lookup_batch(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Every root page request; a hit needs exactly one row with the key."""
    return _root_lookup(spark, folder, location).select("request_id", "target", "n_matches", "found",
                                              *ROOT_VALUES, COUNT)


def root_lookup_with_sentinel(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """As the root lookup, but a miss carries the legacy default record."""
    out = with_sentinel(_root_lookup(spark, folder, location), ROOT_SENTINEL)
    return out.select("request_id", "target", "found", *ROOT_VALUES, COUNT)


def user_lookup_by_id_batch(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Every distinct profile read with the user's name and role (any match, no password)."""
    reads = (read_table(spark, folder, "access_requests").where(F.col("action") == "read")
             .select("request_id", "target_id").distinct())
    out = lookup(reads, "target_id", current_table(spark, folder, "accounts", location, USERS), "id",
                 ["name", "password", "role"], "any")
    return out.select("request_id", "target_id", "found", "name", "role")


def user_lookup_by_name_batch(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Every distinct tried login name resolved to one user; shared names are unknown."""
    names = (read_table(spark, folder, "login_attempts").where(F.col("username").isNotNull())
             .select("username").distinct())
    out = lookup(names, "username", current_table(spark, folder, "accounts", location, USERS), "name",
                 ["id", "password", "role"], "unique")
    return out.select("username", "n_matches", "found", "id", "role")


# Oracle SQL (DuckDB dialect) stating what the jobs above return.
_ROOT_COUNTS = "(SELECT parent, count(*) AS n FROM roots GROUP BY parent)"
_ROOT_GROUPS = """(SELECT root, count(*) AS n, min(parent) AS parent, min(action) AS action,
                          min(object) AS object, min(abstract) AS abstract,
                          min(definition) AS definition
                   FROM roots GROUP BY root)"""

LETTER_LOOKUP_BATCH_SQL = f"""
WITH best AS (
  SELECT DISTINCT ON (letter) letter, glyph, name, meaning, rationale FROM letters
  ORDER BY letter, glyph ASC NULLS FIRST, name ASC NULLS FIRST, meaning ASC NULLS FIRST,
           rationale ASC NULLS FIRST)
SELECT b.request_id, b.target, l.letter IS NOT NULL AS found, l.glyph, l.name, l.meaning,
       l.rationale, CASE WHEN l.letter IS NOT NULL THEN coalesce(c.n, 0) END AS root_count
FROM browse_requests b LEFT JOIN best l ON b.target = l.letter
     LEFT JOIN {_ROOT_COUNTS} c ON l.letter = c.parent
WHERE b.route = 'letter_read'
"""

ROOT_LOOKUP_BATCH_SQL = f"""
SELECT b.request_id, b.target, coalesce(g.n, 0) AS n_matches, coalesce(g.n, 0) = 1 AS found,
       CASE WHEN g.n = 1 THEN g.parent END AS parent, CASE WHEN g.n = 1 THEN g.action END AS action,
       CASE WHEN g.n = 1 THEN g.object END AS object, CASE WHEN g.n = 1 THEN g.abstract END AS abstract,
       CASE WHEN g.n = 1 THEN g.definition END AS definition,
       CASE WHEN g.n = 1 THEN coalesce(c.n, 0) END AS root_count
FROM browse_requests b LEFT JOIN {_ROOT_GROUPS} g ON b.target = g.root
     LEFT JOIN {_ROOT_COUNTS} c ON b.target = c.parent
WHERE b.route = 'root_read'
"""

ROOT_LOOKUP_WITH_SENTINEL_SQL = f"""
SELECT b.request_id, b.target, coalesce(g.n, 0) = 1 AS found,
       CASE WHEN g.n = 1 THEN g.parent ELSE 'NULL' END AS parent,
       CASE WHEN g.n = 1 THEN g.action ELSE 'NULL' END AS action,
       CASE WHEN g.n = 1 THEN g.object ELSE 'NULL' END AS object,
       CASE WHEN g.n = 1 THEN g.abstract ELSE 'NULL' END AS abstract,
       CASE WHEN g.n = 1 THEN g.definition ELSE 'NULL' END AS definition,
       CASE WHEN g.n = 1 THEN coalesce(c.n, 0) ELSE -1 END AS root_count
FROM browse_requests b LEFT JOIN {_ROOT_GROUPS} g ON b.target = g.root
     LEFT JOIN {_ROOT_COUNTS} c ON b.target = c.parent
WHERE b.route = 'root_read'
"""

USER_LOOKUP_BY_ID_BATCH_SQL = """
WITH r AS (SELECT DISTINCT request_id, target_id FROM access_requests WHERE action = 'read'),
best AS (SELECT DISTINCT ON (id) id, name, role FROM accounts WHERE id IS NOT NULL
         ORDER BY id, name ASC NULLS FIRST, password ASC NULLS FIRST, role ASC NULLS FIRST)
SELECT r.request_id, r.target_id, best.id IS NOT NULL AS found, best.name, best.role
FROM r LEFT JOIN best ON r.target_id = best.id
"""

USER_LOOKUP_BY_NAME_BATCH_SQL = """
WITH n AS (SELECT DISTINCT username FROM login_attempts WHERE username IS NOT NULL),
g AS (SELECT name, count(*) AS c, min(id) AS id, min(role) AS role FROM accounts
      WHERE name IS NOT NULL GROUP BY name)
SELECT n.username, coalesce(g.c, 0) AS n_matches, coalesce(g.c, 0) = 1 AS found,
       CASE WHEN g.c = 1 THEN g.id END AS id, CASE WHEN g.c = 1 THEN g.role END AS role
FROM n LEFT JOIN g ON n.username = g.name
"""


def lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Letter and root page targets that find nothing, with how often and by how many readers.

    A miss is a letter page whose target equals no letter, or a root page whose target is
    held by no root or by several rows; these are the spellings readers look for that the
    lexicon lacks or holds ambiguously.
    """
    requests = (read_table(spark, folder, "browse_requests")
                .where(F.col("route").isin(LETTER_READ, ROOT_READ) & F.col("target").isNotNull())
                .select("route", "target", "username"))
    letters = (read_table(spark, folder, "letters").groupBy(F.col("letter").alias("_key"))
               .agg(F.count(F.lit(1)).alias("_n")).withColumn("_route", F.lit(LETTER_READ)))
    roots = (read_table(spark, folder, "roots").groupBy(F.col("root").alias("_key"))
             .agg(F.count(F.lit(1)).alias("_n")).withColumn("_route", F.lit(ROOT_READ)))
    keys = letters.unionByName(roots)
    joined = requests.join(keys, (F.col("route") == F.col("_route")) & (F.col("target") == F.col("_key"))
                           & (F.xxhash64("target") == F.xxhash64("_key")), "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    missed = joined.where(F.when(F.col("route") == LETTER_READ, n == 0).otherwise(n != 1))
    per_user = missed.groupBy("route", "target", "username").agg(F.count(F.lit(1)).alias("_c"))
    return per_user.groupBy("route", "target").agg(F.sum("_c").cast("bigint").alias("n_requests"),
                                                   F.count("username").alias("n_readers"))


LOOKUP_MISSES_SQL = """
WITH r AS (SELECT route, target, username FROM browse_requests
           WHERE route IN ('letter_read', 'root_read') AND target IS NOT NULL),
l AS (SELECT letter, count(*) AS n FROM letters GROUP BY letter),
o AS (SELECT root, count(*) AS n FROM roots GROUP BY root)
SELECT r.route, r.target, count(*) AS n_requests, count(DISTINCT r.username) AS n_readers
FROM r LEFT JOIN l ON r.route = 'letter_read' AND r.target = l.letter
       LEFT JOIN o ON r.route = 'root_read' AND r.target = o.root
WHERE (r.route = 'letter_read' AND l.n IS NULL) OR (r.route = 'root_read' AND coalesce(o.n, 0) <> 1)
GROUP BY r.route, r.target
"""
