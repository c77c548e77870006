"""Exact nearest neighbours by inner product: a blocked matrix join with 8-bit products.

Vectors are packed into blocks. Every block of queries meets every block of vectors in a task
of its own, which multiplies 8-bit copies of both. The rounding error of each product has a
known bound, so a pair whose best possible score is below the worst possible score of enough
others is out. The pairs that are left are computed again in double precision, and the tasks'
short lists are merged by a heap per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.session import checkpoint_dir
from shoresh.sources.tables import read_table

#: Rows of a block of vectors and of a block of queries.
BLOCK_ROWS, QUERY_ROWS = 8192, 4096
#: Queries multiplied with a block at once.
STRIP = 512
#: Queries whose short lists one task merges at once.
MERGED_QUERIES = 512

BLOCK = "dim int, size int, ids binary, vectors binary"
FOUND = "query_row long, query_id long, vec_id long, score double"


def pack_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack (vec_id, embedding) into blocks of up to ``size`` vectors of one length.

    Rows whose vector is null, empty, all zero or holds a null or non-finite component are left
    out, and so are rows without an id.
    """

    def block(dim: int, ids: list[np.ndarray], vectors: list[np.ndarray]) -> pa.RecordBatch:
        ids, vectors = np.concatenate(ids), np.concatenate(vectors)
        return pa.RecordBatch.from_pydict({"dim": pa.array([dim], pa.int32()), "size": pa.array([len(ids)], pa.int32()),
                                           "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            lengths = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(lengths) - lengths
            for dim in np.unique(lengths[lengths > 0]).tolist():
                of = np.flatnonzero(lengths == dim)
                vectors = flat[starts[of][:, None] + np.arange(dim)]
                good = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
                mine = held.setdefault(dim, ([], []))
                mine[0].append(ids[of[good]])
                mine[1].append(vectors[good])
                while sum(map(len, mine[0])) >= size:
                    ids_, vectors_ = np.concatenate(mine[0]), np.concatenate(mine[1])
                    yield block(dim, [ids_[:size]], [vectors_[:size]])
                    mine[0][:], mine[1][:] = [ids_[size:]], [vectors_[size:]]
        for dim, (ids, vectors) in held.items():
            if sum(map(len, ids)):
                yield block(dim, ids, vectors)

    rows = rows.select(rows["vec_id"].cast("long").alias("vec_id"), rows["embedding"].cast("array<double>").alias("v"))
    return rows.where("vec_id IS NOT NULL AND v IS NOT NULL").mapInArrow(pack, BLOCK)


def unpack(row) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row.ids, np.int64)
    return ids, np.frombuffer(row.vectors, np.float64).reshape(len(ids), row.dim)


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit copies, their scales, and the length of what rounding took from each vector.

    The copies hold whole numbers of at most 127 in single precision, whose products add up
    exactly for up to 1,000 components.
    """
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None])
    return codes.astype(np.float32), scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def search_block(queries: np.ndarray, vectors: np.ndarray, k: int,
                 own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The pairs (query, vector, score) among which each query's ``k`` best of the block are.

    ``own`` names the vector that is the query itself, or -1. Single precision adds its own
    small error for longer vectors; the bound leaves room for it.
    """
    codes, scale, lost = quantise(vectors)
    length = np.linalg.norm(vectors, axis=1)
    for first in range(0, len(queries), STRIP):
        q = queries[first:first + STRIP]
        q_codes, q_scale, q_lost = quantise(q)
        near = (q_codes @ codes.T) * q_scale[:, None] * scale
        # q.v - q'.v' = q.(v - v') + (q - q').v', and |v'| is at most |v| + |v - v'|.
        q_length = np.linalg.norm(q, axis=1)
        slack = q_length[:, None] * lost + q_lost[:, None] * (length + lost) + 1e-6 * q_length[:, None] * length
        itself = own[first:first + STRIP]
        rows = np.flatnonzero(itself >= 0)
        near[rows, itself[rows]] = -np.inf
        if near.shape[1] > k:
            worst = np.partition(near - slack, -k, axis=1)[:, -k]
            row, column = np.nonzero((near + slack >= worst[:, None]) & (near > -np.inf))
        else:
            row, column = np.nonzero(near > -np.inf)
        for at in range(0, len(row), 1 << 16):
            r, c = row[at:at + (1 << 16)], column[at:at + (1 << 16)]
            yield first + r, c, (q[r] * vectors[c]).sum(axis=1)


def best_first(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    q = query[order]
    first = np.concatenate([[True], q[1:] != q[:-1]]) if len(q) else np.zeros(0, bool)
    start = np.maximum.accumulate(np.where(first, np.arange(len(q)), 0))
    return order[np.arange(len(q)) - start < k]


def nearest(rows: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """Search all rows for the ``k`` nearest of each row whose vec_id is divisible by ``every``.

    Takes vec_id and embedding (an array of numbers) and ignores other columns. Returns
    query_id, rank (from 1), vec_id and score, nearest first, ties to the smaller vec_id. A row
    is no candidate for itself, but a repeated row is. Vectors are compared with those of their
    own length only. Rows that :func:`pack_blocks` leaves out take no part.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    blocks = pack_blocks(rows, BLOCK_ROWS).withColumn("block", F.monotonically_increasing_id()).checkpoint()

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, vectors = unpack(row)
                at = np.flatnonzero(ids % every == 0)
                if len(at):
                    yield pd.DataFrame({"dim": [row.dim], "size": [len(at)], "block": [row.block], "at": [at.tobytes()],
                                        "ids": [ids[at].tobytes()], "vectors": [vectors[at].tobytes()]})

    queries = blocks.mapInPandas(choose, "dim int, size int, block long, at binary, ids binary, vectors binary")
    groups = max(1, -(-(queries.agg(F.sum("size")).first()[0] or 0) // QUERY_ROWS))
    queries = queries.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int"))

    def tile(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_row": [], "query_id": [], "vec_id": [], "score": []})]
        for row in right.itertuples():
            ids, vectors = unpack(row)
            for q in left.itertuples():
                q_ids, q_vectors = unpack(q)
                at = np.frombuffer(q.at, np.int64)
                own = at if q.block == row.block else np.full(len(at), -1)
                parts = []
                for of, column, score in search_block(q_vectors, vectors, k, own):
                    best = best_first(of, ids[column], score, k)
                    parts.append((of[best], ids[column[best]], score[best]))
                if parts:
                    of, vec, score = (np.concatenate(p) for p in zip(*parts))
                    best = best_first(of, vec, score, k)
                    found.append(pd.DataFrame({"query_row": q.block * BLOCK_ROWS + at[of[best]], "query_id": q_ids[of[best]],
                                               "vec_id": vec[best], "score": score[best]}))
        return pd.concat(found)

    names = blocks.select("dim", F.col("block").alias("other"))
    cells = queries.join(names, "dim").groupBy("dim", "part", "other")
    tiles = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).groupBy("dim", "part", "block")
    found = cells.cogroup(tiles).applyInPandas(tile, FOUND)

    def merge(key: tuple, lists: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, mine in lists.groupby("query_row"):
            best = heapq.nsmallest(k, zip(-mine["score"], mine["vec_id"], mine["query_id"]))
            out += [(q, rank, vec, -score) for rank, (score, vec, q) in enumerate(best, 1)]
        return pd.DataFrame(out, columns=["query_id", "rank", "vec_id", "score"])

    # Each list holds at most k rows a query and block; a bucket of queries is merged in one call.
    buckets = max(1, groups * QUERY_ROWS // MERGED_QUERIES)
    return found.withColumn("bucket", F.pmod(F.xxhash64("query_row"), F.lit(buckets))).groupBy("bucket").applyInPandas(
        merge, "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest(read_table(spark, folder, "embeddings"))
