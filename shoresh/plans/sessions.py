"""Jobs that replay sessions and query the tables with caller-supplied SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoresh.operators import sessions
from shoresh.schemas import USER_COLUMNS
from shoresh.sources.tables import read_table


def session_role_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct logged action judged by the role of the actor's latest successful login."""
    return sessions.replay_decisions(read_table(spark, folder, "login_attempts"),
                                     read_table(spark, folder, "access_requests"),
                                     read_table(spark, folder, "accounts").select(*USER_COLUMNS))


#: View names the SQL sees, and the stored tables behind them.
VIEWS = {"letters": "letters", "roots": "roots", "users": "accounts"}

#: Letters with the number of roots directly under them.
DEFAULT_QUERY = """
SELECT l.letter, l.name, count(r.root) AS root_count
FROM (SELECT DISTINCT * FROM letters) l LEFT JOIN roots r ON r.parent = l.letter
GROUP BY l.letter, l.name
"""


def lexicon_sql_view(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY,
                     args: dict | None = None, cache: bool = False) -> DataFrame:
    """Register the lexicon and users tables as temporary views and run ``query`` over them.

    ``args`` binds named parameter markers (``:name``) so callers never splice values into
    SQL text. ``cache`` keeps the tables in memory for repeated queries in one session.
    """
    for view, name in VIEWS.items():
        table = read_table(spark, folder, name)
        if cache:
            table = table.cache()
        table.createOrReplaceTempView(view)
    return spark.sql(query, args=args)


# Oracle SQL (DuckDB dialect) for the default query; DuckDB registers the same tables
# under their stored names.
LEXICON_SQL_VIEW_SQL = DEFAULT_QUERY
