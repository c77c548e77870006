"""Byte-pair merging over ragged numpy arrays, exact to the merge list of a public tokenizer file.

All sequences advance together: every round finds each sequence's lowest-ranked pair and
merges all its occurrences at once, until no sequence holds a known pair.
"""

from __future__ import annotations

import json

import numpy as np

NO_PAIR = np.int32(2**31 - 1)


class PairTable:
    """A read-only hash table from pairs of small integers to an integer, probed with whole arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, value: np.ndarray):
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        value = value.astype(np.int32)
        self.shift = np.uint64(64 - max(4, int(4 * len(keys) + 1).bit_length()))
        self.levels = []
        while len(keys):
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * 0x5851F42D4C957F2D * len(self.levels) & 0xFFFFFFFFFFFFFFFF)
            slot = (keys * factor) >> self.shift
            _, first = np.unique(slot, return_index=True)
            table = np.full(1 << int(64 - self.shift), np.iinfo(np.uint64).max, np.uint64)
            found = np.full(len(table), NO_PAIR, np.int32)
            table[slot[first]], found[slot[first]] = keys[first], value[first]
            self.levels.append((factor, table, found))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, value = keys[rest], value[rest]

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The value of each pair, ``NO_PAIR`` where there is none."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        out = np.full(len(keys), NO_PAIR, np.int32)
        for factor, table, found in self.levels:
            slot = (keys * factor) >> self.shift
            hit = table[slot] == keys
            out[hit] = found[slot[hit]]
        return out


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Merges:
    """The merge rules and byte symbols of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab = self.vocab = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.ranks = PairTable(np.array([vocab[a] for a, _ in pairs]), np.array([vocab[b] for _, b in pairs]),
                               np.arange(len(pairs)))
        characters = byte_characters()
        suffix = model.get("end_of_word_suffix") or ""
        self.inner = np.array([vocab[c] for c in characters], np.int32)
        self.final = np.array([vocab[c + suffix] for c in characters], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}

    def encode(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge sequences of bytes, given one after the other; returns all ids and each sequence's count."""
        lengths = lengths.astype(np.int64)
        full = np.flatnonzero(lengths)
        symbols = self.inner[data]
        ends = np.cumsum(lengths)[full] - 1
        symbols[ends] = self.final[data[ends]]
        sequence = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        done = []
        while len(symbols):
            first = np.concatenate([[True], sequence[1:] != sequence[:-1]])
            rank = np.full(len(symbols), NO_PAIR, np.int32)
            inside = np.flatnonzero(~first[1:])
            rank[inside] = self.ranks.get(symbols[inside], symbols[inside + 1])
            starts = np.flatnonzero(first)
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            over = best == NO_PAIR
            if over.any():
                done.append((symbols[over], sequence[over]))
                open_ = ~over
                symbols, sequence, rank, best = symbols[open_], sequence[open_], rank[open_], best[open_]
            hit = rank == best
            # In a run such as "aaaa" the pairs overlap: merge every second one, from the left.
            at = np.arange(len(hit))
            hit &= (at - np.maximum.accumulate(np.where(hit, -1, at))) % 2 == 1
            symbols[hit] = self.merged[rank[hit]]
            stay = np.ones(len(hit), bool)
            stay[1:] = ~hit[:-1]
            symbols, sequence = symbols[stay], sequence[stay]
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(lengths), np.int64)
        symbols, sequence = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(sequence, kind="stable")
        return symbols[order], np.bincount(sequence, minlength=len(lengths))
