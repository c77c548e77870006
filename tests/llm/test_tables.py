"""Tables stored on the way through an operator."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shoresh.llm import token_counts
from shoresh.llm.tables import BATCH, BATCH_BYTES, CLEAN_UP, stored


def test_stored_tables_leave_no_shuffle_files(spark):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffle_files():
        found = files.getAllFiles()
        return {found.apply(i).getName() for i in range(found.size()) if found.apply(i).getName().startswith("shuffle_")}

    setting, before = spark.conf.get(CLEAN_UP, "false"), shuffle_files()
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert not shuffle_files() - before
    assert spark.conf.get(CLEAN_UP) == setting
    assert table.agg(F.sum("count")).first()[0] == 1000


def test_workers_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    before = spark.conf.get(BATCH_BYTES)
    texts = spark.range(0, 24, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    found = [r["size"] for r in stored(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) >= 24 << 20
    assert max(found) <= BATCH + (2 << 20)
    assert spark.conf.get(BATCH_BYTES) == before


def test_encoding_keeps_distinct_words_only(monkeypatch):
    # Each made-up word is one token here: its place among the distinct words.
    monkeypatch.setattr(token_counts, "encode_words", lambda merges, words: (np.arange(len(words)), np.ones(len(words), np.int64)))
    texts = [" ".join(f"word{(i * k) % 97}" for i in range(1000)) for k in range(1, 301)]
    tracemalloc.start()
    try:
        ids = token_counts.encode_texts(None, texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [ids[1][i] for i in range(4)] == [0, 2, 4, 6]
    assert peak < 12 << 20
