"""Importance resampling: draw documents in proportion to how much they read like a target.

Every run of up to ``longest`` words is a feature, hashed into a fixed number of buckets. A bucket
gains the log of its share in the target over its share in the documents, and a document weighs
the sum of its features' gains. Documents with the highest weight plus Gumbel noise are drawn, which
is sampling without replacement in proportion to the exponent of the weight.

Much of a corpus is lines that occur again and again. Line ends separate words, so texts are cut at
them and the features of a line that many documents share are computed once and counted as often as
the line occurs. Only runs of words across a line end depend on the document; they are added
separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.llm.tables import stored
from shoresh.llm.text_arrays import run_sums
from shoresh.operators.numbering import numbered
from shoresh.sources.tables import read_table

#: A-Z in lower case; every ASCII character that is no letter or digit ends a word.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: A line that makes up more than one in so many lines is joined by broadcast; there are fewer such lines than this.
COMMON = 1000


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(WORD_BYTES).split()


def buckets_of(features: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(crc32, features), np.uint32, len(features)) % np.uint32(buckets)


def line_features(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of up to ``longest`` words."""
    runs = list(words)
    for n in range(2, longest + 1):
        runs += [b" ".join(words[at:at + n]) for at in range(len(words) - n + 1)]
    return runs


def crossing_features(lines: list[list[bytes]], longest: int) -> list[bytes]:
    """All runs of up to ``longest`` words that don't lie within one line."""
    words = [word for line in lines for word in line]
    of = [number for number, line in enumerate(lines) for _ in line]
    return [b" ".join(words[at:at + n]) for n in range(2, longest + 1)
            for at in range(len(words) - n + 1) if of[at] != of[at + n - 1]]


def distinct_lines(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(line, times, words, features) for every different line of the texts.

    ``line`` is the line's 128-bit hash and ``features`` holds the bucket of each of its features.
    """
    lines = (docs.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''")
             .groupBy("line").agg(F.count(F.lit(1)).alias("times")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                counts.append(len(words))
                features.append(buckets_of(line_features(words, longest), buckets).astype(np.int32))
            yield pa.RecordBatch.from_pydict({"line": batch.column("line"), "times": batch.column("times"),
                                              "words": pa.array(counts, pa.int64()),
                                              "features": pa.array(features, pa.list_(pa.int32()))})

    return (lines.select(F.unhex(F.md5("line")).alias("line"), "times", F.col("line").cast("binary").alias("text"))
            .mapInArrow(hashed, "line binary, times long, words long, features array<int>"))


def hashed_documents(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(row, doc_id, lines, features): each text's line hashes, and its features across line ends."""

    @F.pandas_udf("array<int>")
    def crossing(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: buckets_of(crossing_features(
            [words_of(line) for line in (text or "").encode().split(b"\n")], longest), buckets).astype(np.int32))

    lines = F.transform(F.filter(F.split("text", "\n"), lambda line: line != ""), lambda line: F.unhex(F.md5(line)))
    across = crossing("text") if longest > 1 else F.array().cast("array<int>")
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.coalesce(lines, F.array().cast("array<binary>")).alias("lines"), across.alias("features"))


def bucket_counts(lines: DataFrame, documents: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. The array has one number a bucket."""
    features = lines.select("times", "features").union(documents.select(F.lit(1).cast("long"), "features"))
    summed = features.select("times", F.explode("features").alias("bucket")).groupBy("bucket").agg(F.sum("times").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in summed.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target over its share in the corpus, each count plus one."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(frame: DataFrame, gains: np.ndarray) -> DataFrame:
    """``frame`` with its list ``features`` replaced by how many they are, ``n``, and their summed gains, ``weight``."""
    kept = [c for c in frame.columns if c != "features"]
    types = dict(frame.dtypes)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("features")
            lengths = np.diff(lists.offsets.to_numpy())
            weights = run_sums(gains[lists.flatten().to_numpy()], lengths).astype(np.int64)
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in kept}, "n": pa.array(lengths, pa.int64()),
                                              "weight": pa.array(weights)})

    return frame.mapInArrow(weigh, ", ".join(f"{c} {types[c]}" for c in kept) + ", n long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: str = "2024") -> DataFrame:
    """Weigh every document against ``target`` and draw ``percent`` of those with ``least_words`` words or more.

    Takes doc_id and text of ``docs`` and text of ``target``; other columns are ignored. Returns a
    row for each row of ``docs``: doc_id, n_features, weight, score and rank. Drawn documents have
    ranks 1, 2, ... by score, ties to the smaller doc_id; all others have none. A null or empty text
    has no features and weight 0. The noise in a score depends on seed and doc_id only, so rows that
    share an id share the noise; a row without an id has no score and is never drawn. Without target
    texts all buckets count as equally common in the target.
    """
    lines = stored(distinct_lines(docs, longest, buckets), "distinct_lines")
    documents = stored(hashed_documents(docs, longest, buckets), "line_hashes")
    wanted = bucket_counts(distinct_lines(target, longest, buckets),
                           hashed_documents(target.withColumn("doc_id", F.lit(None)), longest, buckets), buckets)
    gains = bucket_gains(bucket_counts(lines, documents, buckets), wanted)

    weights = weighed(lines.select("line", "times", "words", "features"), gains)
    total = lines.agg(F.sum("times").alias("n")).scalar()
    # Fewer than COMMON lines can pass this test, whatever the size of the corpus.
    common = F.broadcast(weights.where(F.col("times") * COMMON > total).drop("times"))
    places = documents.select("row", "doc_id", F.explode("lines").alias("line"))
    parts = ["row", "doc_id", "words", "n", "weight"]
    across = weighed(documents.select("row", "doc_id", F.lit(0).cast("long").alias("words"), "features"), gains)
    summed = (places.join(common, "line").select(*parts)
              .union(places.join(common, "line", "left_anti").join(weights, "line").select(*parts))
              .union(across.select(*parts))
              .groupBy("row", "doc_id").agg(*[F.sum(c).alias(c) for c in parts[2:]]))

    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    scored = summed.select("row", "doc_id", F.col("n").alias("n_features"), "weight", (F.col("weight") + noise).alias("score"),
                           (F.col("doc_id").isNotNull() & (F.col("words") >= least_words)).alias("eligible"))
    placed = numbered(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id"), F.asc("row")])
    drawn = placed.agg(F.floor(F.count_if("eligible") * percent / 100).alias("n")).scalar()
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight against the benchmark texts, and the tenth of all documents drawn by it."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
