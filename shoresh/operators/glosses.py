"""Glosses of the roots: their words as a reverse dictionary, those a root inherits, and entries merged by spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.operators.spelling import bare
from shoresh.schemas import ROOT_COLUMNS
from shoresh.session import checkpointed

GLOSSES = ("action", "object", "abstract", "definition")
#: Folders of a stored index; a word is read from one of them.
BUCKETS = 16


def words(text: Column) -> Column:
    """Runs of letters in ``text``, with A to Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(r"\p{L}+"), 0)


def word_index(roots: DataFrame) -> DataFrame:
    """(word, root, n_uses, n_roots) for every word of the distinct rows' glosses and root that it explains."""
    glosses = roots.select(*ROOT_COLUMNS).distinct().select("root", F.explode(F.array(*GLOSSES)).alias("gloss"))
    uses = glosses.select(F.explode(words(F.col("gloss"))).alias("word"), "root").groupBy("word", "root").agg(F.count(F.lit(1)).alias("n_uses"))
    spread = uses.groupBy(F.col("word").alias("_word")).agg(F.count(F.lit(1)).alias("n_roots"))
    # The second condition lets Spark split the partition of a word that most roots share.
    same = (F.col("word") == F.col("_word")) & (F.xxhash64("word") == F.xxhash64("_word"))
    return uses.join(spread, same).select("word", "root", "n_uses", "n_roots")


def inherited(roots: DataFrame) -> DataFrame:
    """(root, field, value, depth): each gloss of a root, or of its nearest ancestors that have it.

    Values move down the tree one link a pass, and a root takes those that reach it first, so every
    root and field is settled once and cycles come to an end. Of several values at one depth the
    first in code-point order is taken.
    """
    rows = roots.select(*ROOT_COLUMNS).distinct()
    parents = rows.select(F.col("root").alias("parent")).distinct()
    links = checkpointed(rows.select("root", "parent").distinct().join(parents, "parent", "left_semi"))
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in GLOSSES]))
    new = checkpointed(rows.select("root", named.alias("gloss")).select("root", "gloss.*").where("value IS NOT NULL")
                       .groupBy("root", "field").agg(F.min("value").alias("value")).withColumn("depth", F.lit(0)))
    found = new
    while not new.isEmpty():
        above = new.select(F.col("root").alias("above"), "field", "value", "depth")
        # The second condition lets Spark split the partition of a parent with very many children.
        same = (F.col("parent") == F.col("above")) & (F.xxhash64("parent") == F.xxhash64("above"))
        new = checkpointed(links.join(above, same).groupBy("root", "field").agg(
            F.min("value").alias("value"), (F.first("depth") + 1).alias("depth")).join(found, ["root", "field"], "left_anti"))
        found = found.unionByName(new)
    return found.select("root", "field", "value", "depth")


def merged(roots: DataFrame) -> DataFrame:
    """One entry per spelling without marks and outer white space, with all that its rows say, and its children.

    ``roots`` must hold no spelling that is NULL or bare of letters.
    """
    rows = roots.select(F.col("root").alias("spelling"), bare(F.col("parent")).alias("parent"), *GLOSSES).distinct()
    lists = {"spellings": "spelling", "parents": "parent", "actions": "action", "objects": "object",
             "abstracts": "abstract", "definitions": "definition"}
    entries = rows.groupBy(bare(F.col("spelling")).alias("entry")).agg(
        *[F.sort_array(F.collect_set(column)).alias(name) for name, column in lists.items()])
    children = (rows.select(bare(F.col("spelling")).alias("child"), F.col("parent").alias("_parent")).distinct()
                .groupBy("_parent").agg(F.count(F.lit(1)).alias("child_count")))
    return entries.join(children, F.col("entry") == F.col("_parent"), "left").drop("_parent").fillna(0, ["child_count"])


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_index(index: DataFrame, path: str) -> None:
    """Store ``index`` in the new folder ``path``, in word order; a word that most roots share spreads over several files."""
    placed = index.withColumn("bucket", _bucket(F.col("word")))
    order = ["bucket", "word", "root"]
    placed.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").parquet(path)


def read_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The roots that ``word`` explains; only the files and row groups that may hold it are read."""
    index = spark.read.parquet(path)
    return index.where((F.col("bucket") == _bucket(F.lit(word))) & (F.col("word") == word)).drop("bucket")
