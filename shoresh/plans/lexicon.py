"""Jobs that browse the lexicon: letters, roots, child counts and page indexes.

``location`` names a stored roots table to browse instead of the one in ``folder``, once a job has
written one there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoresh.operators import hierarchy
from shoresh.schemas import ROOTS
from shoresh.sources.json_table import current_table
from shoresh.sources.tables import read_table

#: Default node whose children a parent browse lists: the first letter, as for prefixes.
DEFAULT_PARENT = "א"


def _roots(spark: SparkSession, folder: str, location: str | None) -> DataFrame:
    return current_table(spark, folder, "roots", location, ROOTS)


def letters_list(spark: SparkSession, folder: str, column: str | None = "letter",
                 direction: str | None = "ASC", location: str | None = None) -> DataFrame:
    """Every letter with its number of direct child roots, sorted at run time."""
    return hierarchy.list_letters(read_table(spark, folder, "letters"),
                                  _roots(spark, folder, location), column, direction)


def roots_list(spark: SparkSession, folder: str, column: str | None = "root",
               direction: str | None = "ASC", location: str | None = None) -> DataFrame:
    """Every root with its number of direct children, sorted at run time."""
    return hierarchy.list_roots(_roots(spark, folder, location), column, direction)


def roots_by_prefix(spark: SparkSession, folder: str, prefix: str = "א", column: str | None = "root",
                    direction: str | None = "ASC", location: str | None = None) -> DataFrame:
    """Roots whose spelling starts with ``prefix``, with child counts over the whole lexicon."""
    return hierarchy.browse_roots(_roots(spark, folder, location), prefix=prefix,
                                  column=column, direction=direction)


def roots_by_parent(spark: SparkSession, folder: str, parent: str = DEFAULT_PARENT,
                    column: str | None = "root", direction: str | None = "ASC", location: str | None = None) -> DataFrame:
    """Direct children of one node, each with its own child count."""
    if not parent:
        raise ValueError("parent must be a non-empty letter or root spelling")
    return hierarchy.browse_roots(_roots(spark, folder, location), parent=parent,
                                  column=column, direction=direction)


def root_counts_by_prefix(spark: SparkSession, folder: str, prefix: str = "א", location: str | None = None) -> DataFrame:
    """Children per parent among the roots whose spelling starts with ``prefix``."""
    return hierarchy.counts_by_prefix(_roots(spark, folder, location), prefix)


def child_counts(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Direct children of every parent value, NULL as one group."""
    return hierarchy.child_counts(_roots(spark, folder, location))


def classify_nodes(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Every root labelled by its parent's kind and whether it is a leaf."""
    return hierarchy.classify_nodes(_roots(spark, folder, location))


def root_records(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Roots shaped as records with renamed fields and child counts."""
    return hierarchy.root_records(_roots(spark, folder, location))


def letter_pages(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Per letter: roots its page lists and roots hung directly under it."""
    return hierarchy.letter_pages(read_table(spark, folder, "letters"), _roots(spark, folder, location))


def roots_sorted_top(spark: SparkSession, folder: str, column: str | None = "root",
                     direction: str | None = "ASC", k: int = 100, location: str | None = None) -> DataFrame:
    """The first ``k`` roots, with child counts, under a run-time order."""
    return hierarchy.sorted_top(_roots(spark, folder, location), column, direction, k)


def roots_distinct(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The roots table without whole-row duplicates, in key order."""
    return hierarchy.distinct_sorted(_roots(spark, folder, location), "root")


# Oracle SQL (DuckDB dialect, tables registered as views under their names) stating what
# the jobs above return with their default parameters.
_COUNTS = "(SELECT parent AS _p, count(*) AS root_count FROM roots GROUP BY parent)"

LETTERS_LIST_SQL = f"""
SELECT l.letter, l.glyph, l.name, l.meaning, l.rationale, coalesce(c.root_count, 0) AS root_count
FROM letters l LEFT JOIN {_COUNTS} c ON l.letter = c._p
ORDER BY l.letter ASC NULLS FIRST
"""

ROOTS_LIST_SQL = f"""
SELECT r.root, r.parent, r.action, r.object, r.abstract, r.definition,
       coalesce(c.root_count, 0) AS root_count
FROM roots r LEFT JOIN {_COUNTS} c ON r.root = c._p
ORDER BY r.root ASC NULLS FIRST
"""

ROOTS_BY_PREFIX_SQL = f"""
SELECT r.root, r.parent, r.action, r.object, r.abstract, r.definition,
       coalesce(c.root_count, 0) AS root_count
FROM roots r LEFT JOIN {_COUNTS} c ON r.root = c._p
WHERE starts_with(r.root, 'א')
ORDER BY r.root ASC NULLS FIRST
"""

ROOTS_BY_PARENT_SQL = f"""
SELECT r.root, r.parent, r.action, r.object, r.abstract, r.definition,
       coalesce(c.root_count, 0) AS root_count
FROM roots r LEFT JOIN {_COUNTS} c ON r.root = c._p
WHERE r.parent = 'א'
ORDER BY r.root ASC NULLS FIRST
"""

ROOT_COUNTS_BY_PREFIX_SQL = """
SELECT parent, count(*) AS root_count FROM roots WHERE starts_with(root, 'א') GROUP BY parent
"""

CHILD_COUNTS_SQL = "SELECT parent, count(*) AS root_count FROM roots GROUP BY parent"

CLASSIFY_NODES_SQL = f"""
SELECT r.root, r.parent,
       CASE WHEN r.parent IS NULL THEN NULL WHEN length(r.parent) = 1 THEN 'letter' ELSE 'root' END
           AS parent_kind,
       coalesce(c.root_count, 0) AS root_count, coalesce(c.root_count, 0) = 0 AS is_leaf
FROM roots r LEFT JOIN {_COUNTS} c ON r.root = c._p
"""

ROOT_RECORDS_SQL = f"""
SELECT r.root AS root_name, r.parent, r.action, r.object AS obj, r.abstract AS abstr, r.definition,
       coalesce(c.root_count, 0) AS root_count
FROM roots r LEFT JOIN {_COUNTS} c ON r.root = c._p
"""

LETTER_PAGES_SQL = f"""
SELECT k.letter,
       (SELECT count(*) FROM roots r WHERE starts_with(r.root, k.letter)) AS page_rows,
       coalesce(c.root_count, 0) AS root_count
FROM (SELECT DISTINCT letter FROM letters) k LEFT JOIN {_COUNTS} c ON k.letter = c._p
"""

ROOTS_SORTED_TOP_SQL = f"""
SELECT row_number() OVER (ORDER BY root ASC NULLS FIRST, parent ASC NULLS FIRST,
           action ASC NULLS FIRST, object ASC NULLS FIRST, abstract ASC NULLS FIRST,
           definition ASC NULLS FIRST)::INTEGER AS rank, *
FROM (SELECT r.root, r.parent, r.action, r.object, r.abstract, r.definition,
             coalesce(c.root_count, 0) AS root_count
      FROM roots r LEFT JOIN {_COUNTS} c ON r.root = c._p) t
ORDER BY rank LIMIT 100
"""

ROOTS_DISTINCT_SQL = """
SELECT DISTINCT root, parent, action, object, abstract, definition FROM roots
ORDER BY root ASC NULLS FIRST, parent ASC NULLS FIRST, action ASC NULLS FIRST,
         object ASC NULLS FIRST, abstract ASC NULLS FIRST, definition ASC NULLS FIRST
"""
