"""Pack tokenised documents into as few training sequences as possible.

A grouping genetic algorithm searches for the packing. A child takes whole well-filled
sequences from one parent, drops from the other those that hold the same documents, and fits
what is displaced into the fullest places left. Documents are spread over shards; several
islands work on each shard from different starts and pass their best packing on between epochs.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.llm.bpe import Merges
from shoresh.llm.tables import stored
from shoresh.llm.text_arrays import strings, text_slices
from shoresh.llm.token_counts import encode_texts
from shoresh.sources.tables import read_table

#: Tokens of a sequence.
CAPACITY = 2048
#: Documents of a shard, islands on each, and epochs between which the best packings move.
SHARD, ISLANDS, EPOCHS = 1 << 14, 3, 2
#: Packings on an island, and children of an epoch.
POPULATION, CHILDREN = 4, 12
#: Share of a parent's sequences that a child takes over.
INJECTED = 0.3
#: Tokenised at once.
CODED_BYTES = 1 << 22


def best_fit(lengths: np.ndarray, items: np.ndarray, place: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Put ``items``, longest first, where least room is left over; returns the new fill of all sequences.

    Changes ``place``, the sequence of each item. ``used`` is the fill of the sequences so far.
    """
    used = used.tolist()
    room: list[list[int]] = [[] for _ in range(CAPACITY + 1)]
    for sequence, n in enumerate(used):
        room[CAPACITY - n].append(sequence)
    # Bit r says whether some sequence has exactly r tokens of room.
    open_ = sum(1 << r for r, there in enumerate(room) if there)
    for item in items[np.argsort(-lengths[items], kind="stable")].tolist():
        n = int(lengths[item])
        fitting = open_ >> n
        if fitting:
            r = n + (fitting & -fitting).bit_length() - 1
            sequence = room[r].pop()
            if not room[r]:
                open_ ^= 1 << r
        else:
            r, sequence = CAPACITY, len(used)
            used.append(0)
        place[item] = sequence
        used[sequence] += n
        room[r - n].append(sequence)
        open_ |= 1 << (r - n)
    return np.array(used, np.int64)


def compact(place: np.ndarray) -> np.ndarray:
    """Number the sequences that are in use from 0."""
    return np.unique(place, return_inverse=True)[1].astype(np.int32)


def fitness(lengths: np.ndarray, place: np.ndarray) -> tuple[int, float]:
    """Fewer sequences are better; among equals, those that leave their room in one place."""
    used = np.bincount(place, lengths)
    return -len(used), float((used**2).sum())


def refit(lengths: np.ndarray, place: np.ndarray, displaced: np.ndarray) -> np.ndarray:
    """Fit the ``displaced`` items (a mask) in anew."""
    out = compact(place[~displaced]) if not displaced.all() else np.zeros(0, np.int32)
    child = np.full(len(place), -1, np.int32)
    child[~displaced] = out
    best_fit(lengths, np.flatnonzero(displaced), child, np.bincount(out, lengths[~displaced]).astype(np.int64))
    return compact(child)


def cross(lengths: np.ndarray, one: np.ndarray, other: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """A child of two packings: whole sequences of ``other``, the rest from ``one``."""
    used = np.bincount(other, lengths)
    fullest = np.argsort(-used, kind="stable")[:max(1, len(used) // 2)]
    chosen = np.zeros(len(used), bool)
    chosen[draw.choice(fullest, max(1, int(INJECTED * len(fullest))), replace=False)] = True
    injected = chosen[other]
    broken = np.zeros(one.max() + 1, bool)
    broken[one[injected]] = True
    # The emptiest sequences are opened as well, so that their items get another chance.
    left = np.bincount(one, lengths)
    broken[np.argsort(left, kind="stable")[:max(1, len(left) // 50)]] = True
    return refit(lengths, np.where(injected, one.max() + 1 + other, one), broken[one] & ~injected)


def evolve(lengths: np.ndarray, elite: list[np.ndarray], seed: int) -> np.ndarray:
    """The best packing that one island finds, starting from ``elite`` and shuffled best fits."""
    draw = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // CAPACITY)
    population = list(elite)
    while len(population) < POPULATION:
        # The first try places strictly by length; the others disturb that order a little.
        noise = draw.uniform(0.9, 1, len(lengths)) if population or seed % ISLANDS else np.ones(len(lengths))
        place, used = np.full(len(lengths), -1, np.int32), np.zeros(0, np.int64)
        for part in np.array_split(np.argsort(-lengths * noise, kind="stable"), 8 if noise.min() < 1 else 1):
            used = best_fit(lengths, part, place, used)
        population.append(compact(place))
    ranked = sorted(population, key=lambda p: fitness(lengths, p), reverse=True)
    for _ in range(CHILDREN):
        if len(np.unique(ranked[0])) <= least:
            break
        one, other = draw.choice(len(ranked), 2, replace=False)
        ranked.append(cross(lengths, ranked[one], ranked[other], draw))
        ranked = sorted(ranked, key=lambda p: fitness(lengths, p), reverse=True)[:POPULATION]
    return ranked[0]


def pack(items: DataFrame) -> DataFrame:
    """Add sequence_id and offset to ``items``, which have an int ``length`` of 1 to ``CAPACITY``.

    Lengths of one sequence sum to at most ``CAPACITY``, and its items lie side by side from 0.
    """
    spark = items.sparkSession
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "items")
    shards = items.count() // SHARD + 1
    # The search needs lengths alone; whatever else an item has joins its place at the end.
    sized = items.select("item", "length").withColumn("shard", F.pmod(F.xxhash64("item"), F.lit(shards)).cast("int"))
    tried = "shard int, island int, length long, packing binary"

    def search(key: tuple, mine: pd.DataFrame, elite: pd.DataFrame) -> pd.DataFrame:
        lengths = mine.sort_values(["length", "item"])["length"].to_numpy(np.int64)
        packed = [np.frombuffer(p, np.int32) for p in elite["packing"]]
        best = evolve(lengths, packed, key[0] * 1000 + len(packed) * ISLANDS + key[1])
        return pd.DataFrame({"shard": [key[0]], "island": [key[1]], "length": [len(np.unique(best))], "packing": [best.tobytes()]})

    islands = sized.select("shard", "item", "length", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"))
    elite = spark.createDataFrame([], tried)
    for _ in range(EPOCHS):
        found = stored(islands.groupBy("shard", "island").cogroup(elite.groupBy("shard", "island")).applyInPandas(search, tried),
                       "packings")
        # Each island keeps its best packing and gets its neighbour's.
        elite = found.unionByName(found.withColumn("island", (F.col("island") + 1) % ISLANDS))
    best = found.groupBy("shard").agg(F.min_by("packing", F.struct("length", "island")).alias("packing"))

    def place(key: tuple, mine: pd.DataFrame, chosen: pd.DataFrame) -> pd.DataFrame:
        mine = mine.sort_values(["length", "item"])
        mine["sequence_id"] = np.frombuffer(chosen["packing"].iloc[0], np.int32).astype(np.int64) + (key[0] << 32)
        mine["offset"] = mine.groupby("sequence_id")["length"].cumsum() - mine["length"]
        return mine[["item", "sequence_id", "offset"]]

    placed = sized.groupBy("shard").cogroup(best.groupBy("shard")).applyInPandas(place, "item long, sequence_id long, offset long")
    return items.join(placed, "item").drop("item")


def token_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every document's token ids and an end mark, id 0, in pieces of at most ``CAPACITY``.

    Returns doc_id, piece, start, length and ids. A null or empty text is its
    end mark alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = Merges(tokenizer)
        for part in text_slices(batches, limit=CODED_BYTES):
            rows = []
            for doc, ids in zip(part.column("doc_id").to_pylist(), encode_texts(merges, strings(part.column("text")))):
                ids = np.append(ids, 0).astype(np.int32)
                rows += [(doc, k, at, len(piece := ids[at:at + CAPACITY]), piece)
                         for k, at in enumerate(range(0, len(ids), CAPACITY))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.list_(pa.int32()))])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids array<int>")


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Place every piece of every row of ``docs`` (doc_id, text) in a training sequence.

    One row per piece: doc_id, piece, start, length, ids, sequence_id and offset. Only
    documents longer than a sequence are cut. Repeated rows are packed each; other columns are
    ignored.
    """
    return pack(token_pieces(docs, tokenizer))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token sequences of 2,048, with as few sequences as the search finds.

    Each piece has the CRC-32 of its ids, as little-endian numbers of four bytes, in their place.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    @F.pandas_udf("long")
    def checksum(pieces: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(ids.astype("<u4").tobytes()) for ids in pieces], dtype="int64")

    # Only the checksum is asked for, so the ids themselves need not be moved.
    pieces = token_pieces(read_table(spark, folder, "documents"), path)
    return pack(pieces.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32")))
