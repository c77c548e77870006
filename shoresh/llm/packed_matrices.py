"""Write tokenised documents as packed training matrices.

Each task tokenises its documents and packs them by best-fit decreasing: the longest piece first,
always into the sequence with least room to spare, which a segment tree over the amounts of room
finds. Nothing is moved between tasks. Documents longer than a sequence are split, and every
token of every document is in the output once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.llm.bpe import Merges
from shoresh.llm.text_arrays import strings, text_slices
from shoresh.llm.token_counts import encode_texts
from shoresh.sources.tables import read_table

#: Tokens of a sequence, text packed together at once, and the id between documents and in free places.
LENGTH, BUFFER_BYTES, END = 2048, 1 << 24, 0


class RoomTree:
    """Counts sequences by their room; a node counts all below it."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node //= 2

    def least(self, room: int) -> int | None:
        """The smallest room of at least ``room`` that some sequence has."""
        node = self.leaves + room
        while not self.counts[node]:
            # Climb to the next subtree on the right.
            while node & 1:
                node //= 2
                if not node:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Items by sequence, in the order in which they lie there."""
    tree, by_room, sequences = RoomTree(capacity), [[] for _ in range(capacity + 1)], []
    for item in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[item])
        room = tree.least(n)
        if room is None:
            room, sequence = capacity, len(sequences)
            sequences.append([])
        else:
            sequence = by_room[room].pop()
            tree.change(room, -1)
        sequences[sequence].append(item)
        by_room[room - n].append(sequence)
        tree.change(room - n, 1)
    return sequences


def packed_matrices(docs: DataFrame, tokenizer: str, capacity: int = LENGTH) -> DataFrame:
    """One row per sequence of ``capacity`` ids.

    ``ids`` holds the ids as little-endian unsigned 32-bit numbers, ``positions`` each id's place
    in its document piece in the same form, ``bounds`` the summed lengths from 0 on, and
    ``doc_ids`` and ``starts`` say which document each piece is from and where in it. What lies
    after the last bound is free. A document ends with id 0; a null or empty text is that alone.
    Repeated rows are packed each; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = Merges(tokenizer)
        for part in text_slices(batches, limit=BUFFER_BYTES):
            pieces = []
            for piece in text_slices(iter([part]), limit=BUFFER_BYTES // 4):
                for doc, ids in zip(piece.column("doc_id").to_pylist(), encode_texts(merges, strings(piece.column("text")))):
                    ids = np.append(ids, END).astype("<u4")
                    pieces += [(doc, at, ids[at:at + capacity]) for at in range(0, len(ids), capacity)]
            rows = []
            for items in best_fit_decreasing(np.array([len(p[2]) for p in pieces], np.int64), capacity):
                lengths = [len(pieces[i][2]) for i in items]
                free = capacity - sum(lengths)
                ids = np.concatenate([*[pieces[i][2] for i in items], np.full(free, END, "<u4")])
                positions = np.concatenate([*[np.arange(n, dtype="<u4") for n in lengths], np.zeros(free, "<u4")])
                rows.append({"ids": ids.tobytes(), "positions": positions.tobytes(), "bounds": [0, *np.cumsum(lengths).tolist()],
                             "doc_ids": [pieces[i][0] for i in items], "starts": [pieces[i][1] for i in items]})
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("ids", pa.binary()), ("positions", pa.binary()), ("bounds", pa.list_(pa.int32())),
                        ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64()))])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pack, "ids binary, positions binary, bounds array<int>, doc_ids array<long>, starts array<long>")


def document_matrices(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as rows of a training matrix with segment bounds and positions."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_matrices(read_table(spark, folder, "documents"), path)
