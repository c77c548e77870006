"""Jobs over the lexicon page log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoresh.operators import requests
from shoresh.sources.tables import read_table


def browse_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every page request with its sort parameters checked and normalised."""
    checked = requests.validate_sort(read_table(spark, folder, "browse_requests"))
    return checked.select("request_id", "route", "valid", "sort_by", "direction")


def serve_browse_log(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the page log: whether each request is served, its page rows and lookup hit."""
    return requests.serve_log(read_table(spark, folder, "browse_requests"),
                              read_table(spark, folder, "letters"), read_table(spark, folder, "roots"))


def popular_targets(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most requested targets per route."""
    return requests.popular_targets(read_table(spark, folder, "browse_requests"), k)


# Oracle SQL (DuckDB dialect) stating what the jobs above return.
_VALIDATION = """
SELECT request_id, route, target, parent, valid,
       CASE WHEN sortable AND valid THEN col END AS sort_by,
       CASE WHEN sortable AND valid THEN dir END AS direction
FROM (SELECT *, CASE WHEN route IN ('letter_read', 'root_read', 'root_counts') THEN true
                     WHEN sortable THEN col IS NOT NULL AND dir IS NOT NULL ELSE false END AS valid
      FROM (SELECT request_id, route, target, parent,
                   route IN ('letters_all', 'roots_view') AS sortable,
                   CASE WHEN route = 'letters_all' AND c_letters IN
                             ('letter', 'glyph', 'name', 'meaning', 'rationale', 'root_count')
                        THEN c_letters
                        WHEN route = 'roots_view' AND c_roots IN
                             ('root', 'parent', 'action', 'object', 'abstract', 'definition', 'root_count')
                        THEN c_roots END AS col,
                   CASE WHEN sort_order IS NULL THEN 'ASC'
                        WHEN upper(sort_order) = 'ASC' THEN 'ASC'
                        WHEN upper(sort_order) IN ('DESC', 'DSC') THEN 'DESC' END AS dir
            FROM (SELECT *,
                         CASE WHEN sort_column IS NULL THEN 'letter'
                              WHEN sort_column = 'root count' THEN 'root_count'
                              ELSE sort_column END AS c_letters,
                         CASE WHEN sort_column IS NULL THEN 'root'
                              WHEN sort_column = 'root count' THEN 'root_count'
                              ELSE sort_column END AS c_roots
                  FROM browse_requests) b) t) v
"""

BROWSE_REQUEST_VALIDATION_SQL = f"SELECT request_id, route, valid, sort_by, direction FROM ({_VALIDATION}) v"

SERVE_BROWSE_LOG_SQL = f"""
SELECT v.request_id, v.route, v.valid AS served,
  CASE WHEN NOT v.valid THEN NULL
       WHEN v.route = 'letters_all' THEN (SELECT count(*) FROM letters)
       WHEN v.route IN ('letter_read', 'root_read') THEN 1
       WHEN v.route = 'roots_view' AND coalesce(v.parent, '') <> ''
         THEN (SELECT count(*) FROM roots r WHERE r.parent = v.parent)
       WHEN v.route = 'roots_view'
         THEN (SELECT count(*) FROM roots r WHERE starts_with(r.root, coalesce(v.target, 'א')))
       WHEN v.route = 'root_counts'
         THEN (SELECT count(*) FROM (SELECT DISTINCT parent FROM roots r
                                     WHERE starts_with(r.root, coalesce(v.target, 'א'))) d)
  END AS n_rows,
  CASE WHEN v.route = 'letter_read' THEN EXISTS (SELECT 1 FROM letters l WHERE l.letter = v.target)
       WHEN v.route = 'root_read' THEN (SELECT count(*) FROM roots r WHERE r.root = v.target) = 1
  END AS found
FROM ({_VALIDATION}) v
"""

POPULAR_TARGETS_SQL = """
SELECT route, rank, target, n_requests FROM (
  SELECT route, target, count(*) AS n_requests,
         (row_number() OVER (PARTITION BY route ORDER BY count(*) DESC, target ASC))::INTEGER AS rank
  FROM browse_requests WHERE target IS NOT NULL GROUP BY route, target) t
WHERE rank <= 20
"""
