"""Count the tokens of whole texts under a lower-casing word BPE vocabulary.

Texts are read in slices. Each distinct word of a slice is normalised, split into pre-tokens
and merged once, all words at a time in ragged arrays; a document's count is the sum over its
words. No text is cut, padded or truncated.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from shoresh.llm.bpe import Merges, byte_characters
from shoresh.llm.text_arrays import ragged_index, strings, text_slices, utf8
from shoresh.sources.tables import read_table

#: Pre-tokens of the vocabulary's tokenizer. Here a carriage return separates words, and code
#: points that no text holds stand for special tokens.
PRE_TOKENS = regex.compile(r"[\r\uDC00-\uDCFF]|'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}\uDC00-\uDCFF]+")
LONGEST = 2048
#: Text counted at once; words that repeat within it are merged once.
COUNTED_BYTES = 1 << 22


def normalise(text: str) -> str:
    """Compose characters (NFC) and lower-case each on its own, as the tokenizer does."""
    if text.isascii():
        return text.lower()
    text = unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


@cache
def unknown_characters() -> np.ndarray:
    """Whether each code point is newer than Python's Unicode tables, so that only the tokenizer's may know it."""
    return np.array([unicodedata.category(chr(c)) == "Cn" for c in range(0x110000)])


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def newer_words(text: str) -> list[int]:
    """Which words of ``text``, joined by carriage returns, hold unknown characters."""
    if text.isascii():
        return []
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    # Everything before U+0378 is known, and that is nearly all of most texts.
    if not (further := codes[codes >= 0x378]).size or not unknown_characters()[further].any():
        return []
    return np.unique(np.searchsorted(np.flatnonzero(codes == 13), np.flatnonzero(unknown_characters()[codes]))).tolist()


def encode_newer(merges: Merges, words: list[str]) -> list[np.ndarray]:
    """The ids of words with unknown characters, normalised and split by the tokenizer's own tables."""
    rules, byte = library(merges.path), {c: b for b, c in enumerate(byte_characters())}
    pieces, special, ends = [], {}, []
    for word in words:
        for part in re.split("(" + "|".join(map(re.escape, merges.special)) + ")", word) if merges.special else [word]:
            if part in merges.special:
                special[len(pieces)] = merges.special[part]
                pieces.append("0")
            else:
                pieces += [piece for piece, _ in rules.pre_tokenizer.pre_tokenize_str(rules.normalizer.normalize_str(part))]
        ends.append(len(pieces))
    data = np.array([byte[c] for c in "".join(pieces)], np.uint8)
    ids, sizes = merges.encode(data, np.array([len(piece) for piece in pieces], np.int64))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    ids[starts[list(special)]] = list(special.values())
    return np.split(ids, starts[ends[:-1]])


def encode_words(merges: Merges, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words and each word's number of them. Words hold no blank, line feed or carriage return."""
    text = "\r".join(words)
    if at := newer_words(text):
        newer = dict(zip(at, encode_newer(merges, [words[i] for i in at])))
        ids, sizes = encode_words(merges, ["" if i in newer else word for i, word in enumerate(words)])
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        for i, own in newer.items():
            parts[i], sizes[i] = own, len(own)
        return np.concatenate(parts), sizes
    marks = {chr(0xDC00 + k): s for k, s in enumerate(merges.special) if s in text}
    for mark, special in marks.items():
        text = text.replace(special, mark)
    tokens = PRE_TOKENS.findall(normalise(text))
    special = {i: merges.special[marks[t]] for i, t in enumerate(tokens) if t in marks} if marks else {}
    for i in special:
        tokens[i] = "0"
    data = np.frombuffer("\n".join([*tokens, ""]).encode(), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    breaks = data[starts] == 13
    word = np.cumsum(breaks)[~breaks]
    inside = np.ones(len(data), bool)
    inside[ends] = False
    inside[starts[breaks]] = False
    ids, sizes = merges.encode(data[inside], (ends - starts)[~breaks])
    if special:
        at = np.array(list(special))
        ids[(np.cumsum(sizes) - sizes)[at - np.cumsum(breaks)[at]]] = list(special.values())
    return ids, np.bincount(word, sizes, minlength=len(words)).astype(np.int64)


def split_words(text: str) -> list[str]:
    """The text in pieces that pre-tokens never cross."""
    return text.replace("\n", " ").replace("\r", " ").split(" ")


def encode_texts(merges: Merges, texts: list[str]) -> list[np.ndarray]:
    """The ids of each text."""
    # A new word gets the next number, so only distinct words stay in memory.
    index: defaultdict[str, int] = defaultdict()
    index.default_factory = index.__len__
    at = [np.fromiter(map(index.__getitem__, split_words(text)), np.int32) for text in texts]
    distinct = list(index)
    index.clear()
    ids, sizes = encode_words(merges, distinct)
    starts = np.cumsum(sizes) - sizes
    return [ids[ragged_index(starts[a], sizes[a])] for a in at]


def count_texts(merges: Merges, texts: list[str]) -> np.ndarray:
    """Tokens of each text."""
    words = [split_words(text) for text in texts]
    distinct = list(dict.fromkeys(chain.from_iterable(words)))
    count = dict(zip(distinct, encode_words(merges, distinct)[1].tolist()))
    return np.array([sum(map(count.__getitem__, w)) for w in words], np.int64)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LONGEST) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer`` is the path of the vocabulary file, readable on every worker. A null or
    empty text has no bytes and no tokens; a null doc_id stays null; repeated rows are counted
    each; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = Merges(tokenizer)
        for part in text_slices(batches, limit=COUNTED_BYTES):
            n = count_texts(merges, strings(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(utf8(part.column("text"))[1])), pa.array(n),
                 pa.array(n > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)
