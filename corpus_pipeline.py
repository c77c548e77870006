"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the session, the documents that the stage before kept, and the folder of the
tables. Between stages the documents are written to the shared folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.llm.genetic_packing import pack_documents
from shoresh.llm.ngram_join import keep_one_of_each
from shoresh.llm.personal_data import redact_personal_data
from shoresh.llm.quality_rules import keep_good_documents
from shoresh.llm.repeated_text import without_repeats
from shoresh.llm.tables import stored
from shoresh.sources.tables import read_table


def with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with the text, where there is such a column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base test or a rule learned from the labelled ones."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of more than 50 words, or of 400 bytes or more, that occur more than once."""
    return with_length(without_repeats(docs, words=51))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return with_length(redact_personal_data(docs))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", quality), ("near_copies", near_copies), ("repeated_passages", repeated_passages),
          ("personal_data", personal_data), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
