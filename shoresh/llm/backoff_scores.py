"""Score documents by an n-gram model with stupid backoff, as joins of count tables.

The model of each document is counted on all other documents, so that a text doesn't vouch for
itself. Documents travel in slices of a few megabytes. A slice asks once for each different n-gram
it has, in the part of the count table that the n-gram's hash belongs to; a frequent one costs one
entry a slice. Counts come back to the slice, where they are summed per document. N-grams are asked
for in several passes, one range of parts after the other, so that the disk holds few of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.llm.shingles import FACTOR, mix, word_hashes
from shoresh.llm.tables import stored
from shoresh.llm.text_arrays import text_slices, utf8
from shoresh.sources.tables import read_table

#: What the score with one word less counts where an n-gram is unseen.
BACKOFF = 0.4
#: Bytes of text in a slice, and characters of all texts for each part of the count table.
SLICE, PART = 1 << 22, 1 << 21
#: Passes in which a large collection's n-grams are counted.
PASSES = 4
AS_WRITTEN = np.arange(256, dtype=np.uint8)


def planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes, and so on: small numbers compress well that way."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_planes(data: bytes, kind: type[np.generic]) -> np.ndarray:
    """The numbers that ``planes`` packed."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def ngrams(words: np.ndarray, counts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each word, one row for each length, and whether the text has them."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    grams = np.zeros((longest, len(words)), np.uint64)
    grams[0] = words
    for n in range(1, longest):
        grams[n, 1:] = mix(grams[n - 1, :-1] * np.uint64(FACTOR) + words[1:] + np.uint64(n))
    return grams, place >= np.arange(longest)[:, None]


def in_slices(docs: DataFrame) -> DataFrame:
    """Slices of ``docs``: slice, doc_ids, counts of words, the different words' hashes and each word's place among them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(text_slices(batches, limit=SLICE)):
            words, counts = word_hashes(*utf8(part.column("text")), AS_WRITTEN)
            different, places = np.unique(words, return_inverse=True)
            yield pa.RecordBatch.from_pylist([{
                "slice": first + number, "doc_ids": part.column("doc_id").cast(pa.string()).to_pylist(), "counts": counts.tolist(),
                "different": different.tobytes(), "places": planes(places.astype(np.uint32))}], schema)

    schema = pa.schema([("slice", pa.int64()), ("doc_ids", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())),
                        ("different", pa.binary()), ("places", pa.binary())])
    return docs.mapInArrow(read, "slice long, doc_ids array<string>, counts array<long>, different binary, places binary")


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches; only one is copied at a time, since a slice is large."""
    for batch in batches:
        for place in range(batch.num_rows):
            yield batch.slice(place, 1).to_pylist()[0]


def slice_ngrams(row: dict, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word counts of a slice's documents, and what ``ngrams`` gives for them."""
    counts = np.array(row["counts"], np.int64)
    words = np.frombuffer(row["different"], np.uint64)[from_planes(row["places"], np.uint32)]
    return counts, *ngrams(words, counts, longest)


def corpus_counts(slices: DataFrame, longest: int, bits: int) -> DataFrame:
    """How often all documents have the n-grams of each slice: slice, part and totals in the order of hashes.

    There are 2 to the power ``bits`` parts.
    """
    passes = min(PASSES, 1 << (bits - 1))

    def ask(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            _, grams, there = slice_ngrams(row, longest)
            hashes = grams[there]
            hashes, times = np.unique(hashes[(hashes >> np.uint64(64 - bits)) % np.uint64(passes) == turn], return_counts=True)
            parts, starts = np.unique(hashes >> np.uint64(64 - bits), return_index=True)
            cuts = np.append(starts, len(hashes)).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["slice"]] * len(parts), pa.int64()), pa.array(parts.astype(np.int64)),
                 pa.array([planes(np.diff(hashes[a:b], prepend=np.uint64(0))) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 pa.array([planes(times[a:b].astype(np.uint32)) for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["slice", "part", "hashes", "times"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = [np.cumsum(from_planes(x, np.uint64), dtype=np.uint64) for x in rows["hashes"]]
        _, at = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(at, np.concatenate([from_planes(x, np.uint32) for x in rows["times"]])).astype(np.int64)[at]
        answers = np.split(totals, np.cumsum([len(h) for h in hashes])[:-1])
        return pd.DataFrame({"slice": rows["slice"], "part": rows["part"], "totals": [planes(a) for a in answers]})

    def counted(turn: int) -> DataFrame:
        asked = slices.mapInArrow(partial(ask, turn=turn), "slice long, part long, hashes binary, times binary")
        return stored(asked.groupBy("part").applyInPandas(add_up, "slice long, part long, totals binary"), "totals", compression="zstd")

    return reduce(DataFrame.unionByName, [counted(turn) for turn in range(passes)])


def score_documents(docs: DataFrame, longest: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_words, n_seen_pairs and mean_log_score.

    N-grams have up to ``longest`` words (at least 2). Words are separated by ASCII white space and
    compared by 64-bit hashes. The mean is over all words but the first. A word that no other document has counts
    as seen half a time. Texts of fewer than two words have no pairs and a null score; repeated
    rows are documents of their own; other columns are ignored.
    """
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    # Spark reads many rows of a file at once, so each slice has a file of its own.
    slices = stored(in_slices(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")), "slices",
                    compression="zstd", maxRecordsPerFile="1")
    everything = max(1, slices.agg(F.sum(F.expr("aggregate(counts, 0L, (a, b) -> a + b)"))).first()[0] or 0)

    def score(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = texts.iloc[0]
        counts, grams, there = slice_ngrams(row, longest)
        doc = np.repeat(np.arange(len(counts)), counts)
        others = np.zeros(grams.shape, np.int64)
        if len(doc):
            totals = np.concatenate([from_planes(x, np.int64) for x in answers.sort_values("part")["totals"]])
            _, at = np.unique(grams[there], return_inverse=True)
            _, mine, own = np.unique(np.broadcast_to(doc, grams.shape)[there] * len(totals) + at, return_inverse=True, return_counts=True)
            others[there] = totals[at] - own[mine]
        # From single words up: a longer n-gram that others have replaces the score with one word less.
        value = np.log(np.maximum(others[0], 0.5) / everything)
        for n in range(1, longest):
            seen = others[n] > 0
            before = np.maximum(np.concatenate([[1], others[n - 1, :-1]])[:len(doc)], 1)
            value = np.where(seen, np.log(np.maximum(others[n], 1) / before), value + np.log(BACKOFF) * there[n])
        pairs = np.maximum(counts - 1, 0)
        sums = np.bincount(doc, value * there[1], len(counts))
        return pd.DataFrame({
            "doc_id": pd.array([None if d is None else int(d) for d in row["doc_ids"]], "Int64"), "n_words": counts,
            "n_seen_pairs": np.bincount(doc, others[1] > 0, len(counts)).astype(np.int64),
            "mean_log_score": [s / n if n else None for s, n in zip(sums.tolist(), pairs.tolist())]})

    answers = corpus_counts(slices, longest, max(1, (characters // PART).bit_length()))
    return slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInPandas(
        score, "doc_id long, n_words long, n_seen_pairs long, mean_log_score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like the others."""
    return score_documents(read_table(spark, folder, "documents"))
