"""Jobs that help readers find roots, and publish the lexicon as pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.functions.text import node_kind
from shoresh.operators import glosses, hierarchy, keyed, spelling
from shoresh.operators.numbering import numbered
from shoresh.operators.requests import ROOT_READ, ROOTS_VIEW
from shoresh.plans.maintenance import change_roots, valid_root_changes
from shoresh.schemas import COUNT, ROOT_COLUMNS, ROOTS
from shoresh.session import checkpointed, scratch_path
from shoresh.sources.json_table import JsonTable
from shoresh.sources.raw_json import parse_roots
from shoresh.sources.tables import read_table


def spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For every target that root pages or prefix lists were asked for in vain, the stored root spelled most like it.

    The suggestion is at most one edit away; marks, outer white space and final letter forms don't count.
    """
    roots = read_table(spark, folder, "roots").select("root").distinct()
    by_prefix = (F.col("route") == ROOTS_VIEW) & (F.coalesce("parent", F.lit("")) == "")
    asked = (read_table(spark, folder, "browse_requests")
             .where(F.col("target").isNotNull() & ((F.col("route") == ROOT_READ) | by_prefix))
             .groupBy("target", "route").agg(F.count(F.lit(1)).alias("n")))
    # Every root counts as a prefix of itself, so one table answers both kinds of request.
    known = hierarchy.prefixes(roots, ["root"]).select(F.col("prefix").alias("target"), (F.col("prefix") == F.col("root")).alias("whole"))
    known = known.groupBy("target").agg(F.max("whole").alias("whole"))
    missed = (asked.join(known, "target", "left").where(F.col("whole").isNull() | ((F.col("route") == ROOT_READ) & ~F.col("whole")))
              .groupBy("target").agg(F.sum("n").alias("n_requests")))
    return spelling.suggestions(checkpointed(missed), roots)


def gloss_word_index(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The reverse dictionary, stored in the new folder ``location``: each gloss word with the roots it explains.

    ``glosses.read_word`` looks one word up.
    """
    location = location or scratch_path(spark, "gloss_words")
    glosses.write_index(glosses.word_index(read_table(spark, folder, "roots")), location)
    return spark.read.parquet(location).drop("bucket")


def inherited_glosses(spark: SparkSession, folder: str) -> DataFrame:
    """Every root's glosses, those it lacks taken from its nearest ancestors that have them."""
    return glosses.inherited(read_table(spark, folder, "roots"))


def lexicon_merge(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Stored and imported roots merged into one stored entry per spelling, so that each has one page.

    Unparseable files and records without a spelling go to quarantines next to ``location``.
    """
    base = (location or scratch_path(spark, "entries")).rstrip("/")
    records, bad_files = parse_roots(read_table(spark, folder, "lexicon_files"))
    rows = checkpointed(read_table(spark, folder, "roots").select(*ROOT_COLUMNS).unionByName(records.select(*ROOT_COLUMNS)))
    spelt = F.coalesce(spelling.bare(F.col("root")) != "", F.lit(False))
    for name, rejected in (("files", bad_files), ("records", rows.where(~spelt))):
        JsonTable(spark, f"{base}_quarantine_{name}", rejected.schema).replace(rejected)
    entries = glosses.merged(rows.where(spelt))
    return JsonTable(spark, base, entries.schema).replace(entries)


#: Stored pages; ``page`` names a letter's folder.
PAGES = ("letter string, position long, root string, parent string, parent_kind string, action string, object string, "
         "abstract string, definition string, root_count long, is_leaf boolean, page string")


def browse_pages(letters: DataFrame, roots: DataFrame) -> DataFrame:
    """One page for each letter: all ``roots`` rows whose spelling starts with it, numbered from 1.

    Rows are in code-point order of all their columns, NULLs first.
    """
    keys = letters.select("letter").where("letter IS NOT NULL").distinct()
    counted = hierarchy.with_child_counts(roots.select(*ROOT_COLUMNS), roots)
    longest = keys.agg(F.coalesce(F.max(F.length("letter")), F.lit(0))).scalar()
    # Only starts as short as some letter are made, so that pages are an equi-join.
    starts = F.transform(F.sequence(F.lit(0), F.least(F.length("root"), "_longest")), lambda n: F.substring(F.col("root"), F.lit(1), n))
    listed = (counted.where("root IS NOT NULL").withColumn("_longest", longest).withColumn("letter", F.explode(starts)).drop("_longest")
              .join(keys, "letter"))
    placed = numbered(listed, [F.asc_nulls_first(c) for c in ROOT_COLUMNS], group="letter")
    return placed.select("letter", "position", "root", "parent", node_kind(F.col("parent")).alias("parent_kind"), "action", "object",
                         "abstract", "definition", COUNT, (F.col(COUNT) == 0).alias("is_leaf"))


def lexicon_publish(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Take in the import files, apply the requested edits, store the lexicon and write every letter's browse page.

    ``<location>/roots`` holds the stored table and ``<location>/pages/<its version>`` the pages, which
    are built from it. Next to the table lie the quarantines of unparseable files, records without a
    root and edits that can't apply. :func:`letter_page` reads one letter's page.
    """
    base = (location or scratch_path(spark, "lexicon")).rstrip("/")
    records, bad_files = parse_roots(read_table(spark, folder, "lexicon_files"))
    records = checkpointed(records)
    valid, bad_changes = valid_root_changes(read_table(spark, folder, "root_changes"))
    for name, rejected in (("files", bad_files), ("records", records.where("root IS NULL")), ("changes", bad_changes)):
        JsonTable(spark, f"{base}/roots_quarantine_{name}", rejected.schema).replace(rejected)
    new = records.where("root IS NOT NULL").select(*ROOT_COLUMNS)
    changes = valid.select("seq", "op", *ROOT_COLUMNS)
    stored = change_roots(spark, folder, f"{base}/roots",
                          lambda roots: keyed.apply_changes(roots.unionByName(new), changes, "root", ROOT_COLUMNS))
    path = _pages_path(spark, base)
    # Letters can be any text, so folders are named by their bytes.
    pages = browse_pages(read_table(spark, folder, "letters"), stored).withColumn("page", F.hex("letter"))
    pages.repartitionByRange("page", "position").sortWithinPartitions("page", "position").write.partitionBy("page").parquet(path)
    return spark.read.schema(PAGES).parquet(path).drop("page")


def _pages_path(spark: SparkSession, location: str) -> str:
    return f"{location.rstrip('/')}/pages/{JsonTable(spark, f'{location}/roots', ROOTS).version():08d}"


def letter_page(spark: SparkSession, location: str, letter: str) -> DataFrame:
    """The newest page of one letter, in order; no other letter's files are read."""
    pages = spark.read.schema(PAGES).parquet(_pages_path(spark, location))
    return pages.where(F.col("page") == letter.encode().hex().upper()).drop("page").orderBy("position")


# What the reverse dictionary holds, in DuckDB's SQL.
GLOSS_WORD_INDEX_SQL = r"""
WITH g AS (SELECT root, unnest([action, object, abstract, definition]) AS gloss
           FROM (SELECT DISTINCT root, parent, action, object, abstract, definition FROM roots) d),
w AS (SELECT root, unnest(regexp_extract_all(translate(gloss, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\p{L}+')) AS word
      FROM g WHERE gloss IS NOT NULL),
u AS (SELECT word, root, count(*) AS n_uses FROM w GROUP BY word, root)
SELECT word, root, n_uses, count(*) OVER (PARTITION BY word) AS n_roots FROM u
"""
