"""Encode and decode whole texts with a byte-level BPE vocabulary and an automaton of frequent words.

Frequent words of the corpus are compiled into a minimal acyclic transducer: states with equal
continuations are shared, and the numbers on a word's edges add up to its place in the list of
encoded words. It is one flat file that each Python worker maps into memory. Words outside it
are merged exactly, so which words it holds changes only the speed.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.llm.bpe import Merges, byte_characters
from shoresh.llm.text_arrays import ragged_index, run_sums, strings, text_slices
from shoresh.sources.tables import read_table

#: Stretches that pre-tokens never cross: a word with the space before it, or white space.
UNITS = regex.compile(r" ?\P{White_Space}+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Where this is absent, a text can be cut before every space.
WIDE_BLANK = regex.compile(r" \s")
#: Marks a unit without a space before it; no text holds this code point.
BARE = "\ud800"
#: The lexicon holds the words that make up at least one in this many of some input partition,
#: and at most this many words.
SHARE = 1 << 15
#: Text encoded at once; words that repeat within it are looked up once.
CODED_BYTES = 1 << 22


def build_transducer(words: list[bytes]) -> np.ndarray:
    """Edges (state, byte, next state, number, final) of the smallest acyclic automaton of ``words``.

    The words are distinct and in byte order. State 0 is the start.
    """
    numbers: dict[tuple, int] = {}
    leading: dict[int, int] = {}
    final: dict[int, int] = {}
    edges: list[tuple[int, int, int, int, int]] = []

    def fix(state: int, ends: int, out: list[tuple[int, int]]) -> None:
        total = ends
        for byte, following in out:
            edges.append((state, byte, following, total, final[following]))
            total += leading[following]
        leading[state], final[state] = total, ends

    open_states: list[list] = [[0, []]]
    last = b""
    for word in [*words, b""]:
        shared = len(os.path.commonprefix([word, last]))
        while len(open_states) > shared + 1:
            ends, out = open_states.pop()
            key = (ends, *out)
            if key not in numbers:
                numbers[key] = len(numbers) + 1
                fix(numbers[key], ends, out)
            open_states[-1][1].append((last[len(open_states) - 1], numbers[key]))
        if word:
            open_states += [[0, []] for _ in word[shared:]]
            open_states[-1][0] = 1
            last = word
    fix(0, *open_states[0])
    return np.array(edges, np.int32).reshape(-1, 5)


def compile_lexicon(merges: Merges, words: list[str]) -> bytes:
    """The lexicon file: three sizes, the edges by (state, byte), and the ids of all words."""
    known = sorted({w.encode() for w in words} - {b""})
    ids, sizes = merge_units(merges, [w.decode() for w in known])
    edges = build_transducer(known)
    edges = edges[np.lexsort((edges[:, 1], edges[:, 0]))]
    keys = edges[:, 0] * 256 + edges[:, 1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    parts = [[len(keys), len(known), len(ids)], keys, edges[:, 2], edges[:, 3], edges[:, 4], starts, ids]
    return b"".join(np.asarray(p, np.int32).tobytes() for p in parts)


class Lexicon:
    """A compiled lexicon, mapped into memory; looks up all words of a slice together."""

    def __init__(self, content: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(content)
            file.flush()
            table = np.memmap(file, np.int32, "r")
        n_edges, n_words, n_ids = (int(n) for n in table[:3])
        sizes = [n_edges] * 4 + [n_words + 1, n_ids]
        self.keys, self.next, self.number, self.final, self.starts, self.ids = np.split(
            table[3:], np.cumsum(sizes)[:-1])

    def find(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of each word (a run of ``data``), -1 for words that the lexicon lacks."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return found
        word = np.flatnonzero(lengths > 0)
        state, total, step = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64), 0
        while len(word):
            key = state * 256 + data[starts[word] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            word, edge, total = word[known], edge[known], total[known] + self.number[edge[known]]
            step += 1
            ended = lengths[word] == step
            whole = ended & (self.final[edge] == 1)
            found[word[whole]] = total[whole]
            word, state, total = word[~ended], self.next[edge[~ended]].astype(np.int64), total[~ended]
        return found


def merge_units(merges: Merges, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Split units into pre-tokens and merge those; returns all ids and each unit's count."""
    tokens = [[u] if u.removeprefix(" ").isalpha() else PRE_TOKENS.findall(u) for u in units]
    flat = [t.encode() for unit in tokens for t in unit]
    ids, sizes = merges.encode(np.frombuffer(b"".join(flat), np.uint8), np.array([len(t) for t in flat], np.int64))
    return ids, run_sums(sizes, np.array([len(t) for t in tokens], np.int64))


class Codec:
    """Encodes and decodes texts; ``lexicon`` is a compiled lexicon of any words."""

    def __init__(self, merges: Merges, lexicon: bytes):
        self.merges, self.lexicon = merges, Lexicon(lexicon)
        self.special = regex.compile("(" + "|".join(map(regex.escape, merges.special)) + ")") if merges.special else None
        value = {c: b for b, c in enumerate(byte_characters())}
        tokens = {i: bytes(value[c] for c in t) for t, i in merges.vocab.items()}
        tokens |= {i: t.encode() for t, i in merges.special.items()}
        self.sizes = np.zeros(max(tokens) + 1, np.int64)
        for i, token in tokens.items():
            self.sizes[i] = len(token)
        self.bytes = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)
        self.offsets = np.cumsum(self.sizes) - self.sizes

    def units(self, text: str) -> list[str]:
        """The text in stretches that can be encoded one by one.

        A stretch leaves out the space it starts with, or else starts with ``BARE``.
        """
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [BARE + u for i, part in enumerate(parts) for u in ([part] if i % 2 else UNITS.findall(part))]
        if WIDE_BLANK.search(text) or not text or text[-1] == " ":
            return [BARE + u for u in UNITS.findall(text)]
        first, *rest = text.split(" ")
        return [BARE + first, *rest] if first else rest

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        units = [self.units(text) for text in texts]
        keys = dict.fromkeys(chain.from_iterable(units))
        words = [k[1:] if k[:1] == BARE else " " + k for k in keys]
        index = dict(zip(keys, range(len(keys))))
        at = [np.fromiter(map(index.__getitem__, u), np.int64, len(u)) for u in units]
        special = {BARE + s: i for s, i in self.merges.special.items()}
        encoded = [w.encode() for w in words]
        lengths = np.array([len(w) for w in encoded], np.int64)
        found = self.lexicon.find(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum(lengths) - lengths, lengths)
        for unit in special.keys() & index.keys():
            found[index[unit]] = -1
        unseen = np.flatnonzero(found < 0)
        ids, sizes = merge_units(self.merges, [words[i] for i in unseen])
        pool = np.concatenate([self.lexicon.ids, ids, list(special.values())]).astype(np.uint32)
        starts, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        known = found >= 0
        starts[known] = self.lexicon.starts[found[known]]
        counts[known] = self.lexicon.starts[found[known] + 1] - starts[known]
        starts[unseen], counts[unseen] = len(self.lexicon.ids) + np.cumsum(sizes) - sizes, sizes
        for i, unit in enumerate(special):
            if unit in index:
                starts[index[unit]], counts[index[unit]] = len(self.lexicon.ids) + len(ids) + i, 1
        return [pool[ragged_index(starts[a], counts[a])] for a in at]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        return self.bytes[ragged_index(self.offsets[ids], self.sizes[ids])].tobytes().decode("utf-8", "replace")


def frequent_words(docs: DataFrame, share: int = SHARE) -> list[str]:
    """The words that are frequent in some partition of ``docs``, the most frequent ``share`` of them.

    A partition keeps at most a few times ``share`` counts, whatever its size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = 0, Counter()
        for part in text_slices(batches):
            for text in strings(part.column("text")):
                words = UNITS.findall(text)
                seen += len(words)
                counts.update(words)
            if len(counts) > 8 * share:
                counts = Counter({w: n for w, n in counts.items() if n > seen / (8 * share)})
        kept = {w: n for w, n in counts.items() if n > 1 and n * share >= seen and len(w) <= 64}
        yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())],
                                         ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(share).collect()]


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, ids (array of int) and the decoded text.

    ``tokenizer`` is the path of the vocabulary file, readable on every worker. A null or empty
    text has no ids and decodes to an empty text; repeated rows are encoded each; other columns
    are ignored.
    """

    def rows(part: pa.RecordBatch, ids: list[np.ndarray], texts: list[str]) -> pa.RecordBatch:
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        flat = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(texts, pa.string())],
            ["doc_id", "ids", "text"])

    return coded(docs, tokenizer, rows, "doc_id long, ids array<int>, text string")


def digest_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """As :func:`encode_documents`, but with digests in place of ids and text, taken inside the task."""

    def rows(part: pa.RecordBatch, ids: list[np.ndarray], texts: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()),
             pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids], pa.string()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return coded(docs, tokenizer, rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def coded(docs: DataFrame, tokenizer: str, rows, schema: str) -> DataFrame:
    """Encode and decode every text and hand each slice's ids and texts to ``rows``."""
    words = frequent_words(docs)
    lexicon = docs.sparkSession.sparkContext.broadcast(compile_lexicon(Merges(tokenizer), words))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(Merges(tokenizer), lexicon.value)
        for part in text_slices(batches, limit=CODED_BYTES):
            ids = codec.encode(strings(part.column("text")))
            yield rows(part, ids, [codec.decode(i) for i in ids])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(code, schema)


def document_codec_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of both show that either can be reproduced."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return digest_documents(read_table(spark, folder, "documents"), path)
