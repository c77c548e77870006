"""Hard negatives: for an anchor and a row of its label, the nearest rows of other labels in a score window.

Vectors are laid along a Hilbert curve, label by label, and cut into blocks. A block's row in the
stored table also holds the smallest and largest value of every dimension, its zone map. Interval
arithmetic turns an anchor and a zone map into bounds for the inner products in that block, and only
blocks whose bounds meet one of the anchor's windows are read for it.

Scores are inner products in double precision, so those of whole numbers are exact. Windows are kept in
hundredths of a score, which lets whole scores meet limits in percent exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoresh.llm.tables import stored
from shoresh.llm.vector_search import best_first
from shoresh.sources.tables import read_table

#: Rows of a block, blocks whose zone maps or vectors one task takes, and anchors it compares with them.
BLOCK_ROWS, CHUNK_BLOCKS, PART_ANCHORS = 512, 128, 1024
#: The curve runs through this many leading dimensions, with so many bits for each.
CURVE_DIMS, CURVE_BITS = 8, 4

BLOCKS = "dim int, label string, first long, ids binary, vectors binary, low binary, high binary"
ANCHORS = "row long, anchor_id long, dim int, label string, vector binary, lowest array<double>, highest array<double>"
FOUND = "row long, window int, vec_id long, score double"


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells``, whole numbers below 2^bits.

    Coordinates become the curve's transposed index by undoing its rotations from the coarsest bit
    to the finest and taking the Gray code; interleaving the bits gives the position.
    """
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for row in x:
            inverted = (row >> bit) & 1 == 1
            swapped = np.where(inverted, 0, (x[0] ^ row) & finer)
            x[0] ^= np.where(inverted, finer, swapped)
            row ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    odd = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        odd ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= odd
    position = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            position = position << 1 | row >> bit & 1
    return position


def curve_positions(vectors: np.ndarray) -> np.ndarray:
    """Where each vector's direction lies on the curve; components beyond 2.5 times the usual size share the outer cells."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    usual = vectors[:, :CURVE_DIMS] / np.where(length > 0, length, 1) * np.sqrt(vectors.shape[1])
    cells = np.clip((usual + 2.5) / 5 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
    return hilbert_positions(cells, CURVE_BITS)


def on_the_curve(rows: DataFrame) -> DataFrame:
    """(dim, label, position, vec_id, vector) of every row that takes part."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("v")
            lengths = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(lengths) - lengths
            for dim in np.unique(lengths[lengths > 0]).tolist():
                of = np.flatnonzero(lengths == dim)
                vectors = flat[starts[of][:, None] + np.arange(dim)]
                good = np.isfinite(vectors).all(axis=1)
                of, vectors = of[good], vectors[good]
                yield pa.RecordBatch.from_pydict({
                    "dim": pa.array(np.full(len(of), dim), pa.int32()), "label": batch.column("label").take(pa.array(of)),
                    "position": pa.array(curve_positions(vectors)), "vec_id": batch.column("vec_id").take(pa.array(of)),
                    "vector": pa.array([v.tobytes() for v in vectors], pa.binary())})

    named = rows.select(rows["vec_id"].cast("long").alias("vec_id"), rows["label"].cast("string").alias("label"),
                        rows["embedding"].cast("array<double>").alias("v"))
    return named.where("vec_id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL").mapInArrow(
        place, "dim int, label string, position long, vec_id long, vector binary")


def curve_blocks(rows: DataFrame) -> DataFrame:
    """The stored blocks: vectors of one length and label that follow each other on the curve, with their zone map.

    ``block`` names a block; ``first`` + n is a number of its own for its row n.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            vectors = np.frombuffer(b"".join(row[3] for row in held), np.float64).reshape(len(held), held[0][0])
            ids = np.array([row[2] for row in held], np.int64)
            return pa.RecordBatch.from_pydict({
                "dim": pa.array([held[0][0]], pa.int32()), "label": [held[0][1]], "first": pa.array([held[0][4]], pa.int64()),
                "ids": [ids.tobytes()], "vectors": [vectors.tobytes()],
                "low": [vectors.min(axis=0).tobytes()], "high": [vectors.max(axis=0).tobytes()]})

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("dim", "label", "vec_id", "vector", "row"))):
                if held and (len(held) == BLOCK_ROWS or held[0][:2] != row[:2]):
                    yield block()
                    held.clear()
                held.append(row)
        if held:
            yield block()

    order = ["dim", "label", "position", "vec_id"]
    laid = on_the_curve(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    packed = laid.withColumn("row", F.monotonically_increasing_id()).mapInArrow(pack, BLOCKS)
    return stored(packed.withColumn("block", F.col("first")), "vector_blocks")


def unpack(row) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block."""
    ids = np.frombuffer(row.ids, np.int64)
    return ids, np.frombuffer(row.vectors, np.float64).reshape(len(ids), row.dim)


def choose_anchors(blocks: DataFrame, every: int, positives: int) -> DataFrame:
    """Rows whose vec_id is divisible by ``every``, each with one open window for its ``positives`` nearest.

    The window starts at the score of the last of them within the anchor's own block, since the
    nearest ones overall can't score less.
    """

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, vectors = unpack(row)
                at = np.flatnonzero(ids % every == 0)
                if not len(at):
                    continue
                lowest = np.full(len(at), -np.inf)
                if len(ids) > positives:
                    scores = vectors[at] @ vectors.T
                    scores[np.arange(len(at)), at] = -np.inf
                    lowest = 100 * np.partition(scores, -positives, axis=1)[:, -positives]
                    lowest -= 1e-9 * np.abs(lowest)
                yield pd.DataFrame({"row": row.first + at, "anchor_id": ids[at], "dim": row.dim, "label": row.label,
                                    "vector": [v.tobytes() for v in vectors[at]], "lowest": [[x] for x in lowest],
                                    "highest": [[np.inf]] * len(at)})

    return blocks.select("dim", "label", "first", "ids", "vectors").mapInPandas(choose, ANCHORS)


def anchor_arrays(anchors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors and windows of some anchors; an anchor with fewer windows than others has empty ones in their place."""
    vectors = np.stack([np.frombuffer(v, np.float64) for v in anchors["vector"]])
    most = max(map(len, anchors["lowest"]))
    lowest, highest = np.full((len(anchors), most), np.inf), np.full((len(anchors), most), -np.inf)
    for n, (low, high) in enumerate(zip(anchors["lowest"], anchors["highest"])):
        lowest[n, :len(low)], highest[n, :len(high)] = low, high
    return vectors, lowest, highest


def blocks_to_read(anchors: pd.DataFrame, zones: pd.DataFrame, same: bool) -> np.ndarray:
    """For each anchor and zone map, whether the block may hold a row of the wanted labels in one of the anchor's windows.

    The bounds leave room for what rounding may add to sums of fractions.
    """
    vectors, lowest, highest = anchor_arrays(anchors)
    low, high = (np.stack([np.frombuffer(z, np.float64) for z in zones[c]]) for c in ("low", "high"))
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    slack = 1e-12 * (np.abs(vectors) @ np.maximum(np.abs(low), np.abs(high)).T)
    least, most = up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack
    met = np.zeros(least.shape, bool)
    for window in range(lowest.shape[1]):
        met |= (100 * most >= lowest[:, window, None]) & (100 * least <= highest[:, window, None])
    return met & ((anchors["label"].to_numpy()[:, None] == zones["label"].to_numpy()) == same)


def best_in_windows(anchors: DataFrame, blocks: DataFrame, same: bool, k: int) -> DataFrame:
    """(row, window, vec_id, score): the ``k`` highest scores in each window of each anchor.

    Candidates have the anchor's own label if ``same``, else another one; the anchor itself is none.
    Anchors meet the zone maps in groups of bounded size, and then the vectors of the chosen blocks.
    """
    n_anchors, n_blocks = anchors.count(), blocks.count()
    parts, chunks = max(1, -(-n_anchors // PART_ANCHORS)), max(1, -(-n_blocks // CHUNK_BLOCKS))
    parted = anchors.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"))
    asking = parted.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    chunked = blocks.withColumn("chunk", F.pmod(F.xxhash64("block"), F.lit(chunks)).cast("int"))
    zones = (chunked.select("chunk", "dim", "label", "block", "low", "high")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    cell = ["dim", "part", "chunk"]

    def choose(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"part": [], "block": []})
        read = blocks_to_read(left, right, same).any(axis=0)
        return pd.DataFrame({"part": key[1], "block": right["block"][read]})

    chosen = asking.groupBy(*cell).cogroup(zones.groupBy(*cell)).applyInPandas(choose, "part int, block long")
    reading = chunked.join(chosen, "block")

    def score(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"row": [], "window": [], "vec_id": [], "score": []})]
        if not len(left) or not len(right):
            return out[0]
        wanted = blocks_to_read(left, right, same)
        vectors, lowest, highest = anchor_arrays(left)
        rows = left["row"].to_numpy()
        lowest = lowest.copy()
        for n, block in enumerate(right.itertuples()):
            at = np.flatnonzero(wanted[:, n])
            if not len(at):
                continue
            ids, others = unpack(block)
            scores = vectors[at] @ others.T
            own = rows[at] - block.first
            inside = np.flatnonzero((own >= 0) & (own < len(ids)))
            scores[inside, own[inside]] = np.nan
            hundredths = 100 * scores
            for window in range(lowest.shape[1]):
                of, column = np.nonzero((hundredths >= lowest[at, window, None]) & (hundredths <= highest[at, window, None]))
                best = best_first(of, ids[column], scores[of, column], k)
                of, column = of[best], column[best]
                found = scores[of, column]
                out.append(pd.DataFrame({"row": rows[at[of]], "window": window, "vec_id": ids[column], "score": found}))
                # Later blocks must reach the last of k scores found in this one.
                full = np.flatnonzero(np.bincount(of, minlength=len(at)) == k)
                worst = np.full(len(at), np.inf)
                np.minimum.at(worst, of, found)
                lowest[at[full], window] = np.maximum(lowest[at[full], window], 100 * worst[full])
        return shortened(pd.concat(out), k)

    found = asking.groupBy(*cell).cogroup(reading.groupBy(*cell)).applyInPandas(score, FOUND)
    best_last = Window.partitionBy("row", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_last)).where(F.col("rank") <= k)


def shortened(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of each anchor's windows."""
    if not len(found):
        return found
    pair = found.groupby(["row", "window"], sort=False).ngroup().to_numpy()
    return found.iloc[best_first(pair, found["vec_id"].to_numpy(), found["score"].to_numpy(), k)]


def mine(rows: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3,
         least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels in a window.

    Takes vec_id, embedding (an array of numbers) and label, and ignores other columns. Anchors are
    the rows whose vec_id is divisible by ``every``. A negative's score lies between
    ``least_percent`` and ``most_percent`` of the positive's, both included. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score, higher scores first,
    ties to the smaller vec_id. Vectors are compared with those of their own length only. Rows with
    a null id, label or vector, an empty vector, or a null or non-finite component take no part. A
    row is not its own positive, but a repeated row is.
    """
    blocks = curve_blocks(rows)
    anchors = stored(choose_anchors(blocks, every, positives), "anchors")
    nearest = best_in_windows(anchors, blocks, True, positives)
    pairs = nearest.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("pairs"))
    windows = stored(anchors.drop("lowest", "highest").join(pairs, "row").select(
        "*", F.transform("pairs", lambda pair: pair["score"] * least_percent).alias("lowest"),
        F.transform("pairs", lambda pair: pair["score"] * most_percent).alias("highest")), "score_windows")
    found = best_in_windows(windows.drop("pairs"), blocks, False, negatives)
    positive = F.get("pairs", F.col("window"))
    return found.join(windows.select("row", "anchor_id", "pairs"), "row").select(
        "anchor_id", positive["vec_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, with vectors in whole 256ths and every seventh label shifted by one.

    The shifted labels stand for rows that were labelled wrongly.
    """
    rows = read_table(spark, folder, "embeddings")
    # A comparison with NaN or infinity must not turn into a whole number, so such components become null.
    whole = F.transform(F.col("embedding").cast("array<double>"),
                        lambda x: F.when(F.abs(x) < F.lit(float("inf")), F.floor(x * 256)).cast("double"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    found = mine(rows.select("vec_id", label.alias("label"), whole.alias("embedding")))
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})
