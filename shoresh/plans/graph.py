"""Jobs that follow the lexicon tree to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoresh.operators import graph
from shoresh.sources.tables import read_table


def root_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Per root: edges on the shortest chain up to a letter, and that letter."""
    return graph.depths(read_table(spark, folder, "roots"), read_table(spark, folder, "letters"))


def subtree_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per letter and root: children, all descendants and the height below it."""
    return graph.subtree_sizes(read_table(spark, folder, "roots"), read_table(spark, folder, "letters"))


def unreachable_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Roots with no chain to any letter, with the dead ends where their chains stop."""
    return graph.unreachable(read_table(spark, folder, "roots"), read_table(spark, folder, "letters"))


# Oracle SQL (DuckDB dialect): breadth-first search as a recursive query, cut off after
# as many levels as there are edges, which no shortest chain exceeds.
ROOT_DEPTHS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT root, parent FROM roots WHERE parent IS NOT NULL),
b(node, top, d) AS (
  SELECT e.root, e.parent, 1 FROM e WHERE e.parent IN (SELECT letter FROM letters)
  UNION
  SELECT e.root, b.top, b.d + 1 FROM e JOIN b ON e.parent = b.node
  WHERE b.d < (SELECT count(*) FROM e)),
best AS (SELECT node, min(d) AS d FROM b GROUP BY node)
SELECT r.root, best.d::INTEGER AS depth,
       (SELECT min(top) FROM b WHERE b.node = r.root AND b.d = best.d) AS top_letter
FROM (SELECT DISTINCT root FROM roots) r LEFT JOIN best ON r.root = best.node
"""
