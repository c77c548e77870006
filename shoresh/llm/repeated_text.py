"""Find and remove long passages that occur more than once, to the byte.

A byte goes if a string of 400 bytes that covers it also starts anywhere else. Passages can also be
measured in words: each word then becomes a code of fixed size, and strings of codes are looked for
in the same way. Every string holds an anchor, chosen by the string's own bytes alone, so equal strings have equal anchors at
equal distances. Texts are cut into segments around those anchors whose surroundings occur
again, and segments with the same surroundings meet in one task, lined up at their anchors.

There the column-wise construction sorts them: from the last column to the first, each round
puts one more byte in front of every segment, which reorders the column of the collection's
Burrows-Wheeler transform stably and updates the common prefix of neighbours. A string is
repeated if a neighbour shares all its bytes. Columns lie in an external file that is
written and read in sequence, so memory holds two small numbers a segment.

Surroundings with too many segments for one task are split by where their strings start, and by
what all strings of such a range cover, until each string is counted by itself.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.llm.shingles import BYTE_VALUES, mix, powers, word_hashes
from shoresh.llm.tables import free_name, stored
from shoresh.llm.text_arrays import ragged_index, text_slices, utf8
from shoresh.sources.tables import read_table

#: Length of the strings that may not repeat.
LENGTH = 400
#: An anchor lies in the first bytes of its string; the ``CONTEXT`` bytes from it on decide who meets.
CONTEXT, GRAM = 96, 24
#: Bytes of a word's code.
CODE = 6
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: No UTF-8 text and no code holds this byte; it fills up short segments.
FILL = 255
#: Anchors and segments that meet in one task, as a rule, and rows of a block of the external file.
ANCHORS, SEGMENTS, BLOCK = 1 << 19, 1 << 14, 1 << 13
#: Starts in a range, from one split of a large group to the next.
RANGES = (32, 4, 1)


def word_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all words, and the offsets between the texts. White space doesn't count."""
    hashes, counts = word_hashes(*utf8(column), np.arange(256))
    codes = np.minimum(hashes.view(np.uint8).reshape(-1, 8)[:, :CODE], FILL - 1)
    return codes.ravel(), np.concatenate([[0], np.cumsum(counts)]) * CODE


class Strings(NamedTuple):
    """Which strings may not repeat: their bytes, how texts are read, and the bytes from one start to the next."""

    length: int = LENGTH
    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]] = utf8
    step: int = 1

    @property
    def window(self) -> int:
        """Bytes of a string in which its anchor can lie."""
        return self.length - CONTEXT


class Anchors:
    """The anchors of some texts, and the strings that start before each of them.

    ``at`` holds positions in ``data``, ``first`` and ``last`` the first and last start of a
    string with that anchor, ``text`` the number of the text, ``context`` a hash of what follows.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, strings: Strings):
        n, window = len(data), strings.window
        up, down = powers(n + 1)
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:n], dtype=np.uint64)])
        self.down = down
        sizes = np.diff(offsets)
        start = ragged_index(offsets[:-1], np.maximum(sizes - strings.length + 1, 0))
        if not len(start):
            self.at = self.first = self.last = self.text = np.zeros(0, np.int64)
            self.context = np.zeros(0, np.uint64)
            return
        place = np.arange(n - GRAM + 1)
        rank = (self.hash(place, place + GRAM) & ~np.uint64(0xFFFFFFFF)) | place.astype(np.uint64)
        width = 1
        while width * 2 <= window:
            rank = np.minimum(rank[:-width], rank[width:])
            width *= 2
        rank = np.minimum(rank[start], rank[start + window - width])
        at = (rank & np.uint64(0xFFFFFFFF)).astype(np.int64)
        change = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        self.at, self.first = at[change], start[change]
        self.last = start[np.append(change[1:], len(start)) - 1]
        self.text = np.searchsorted(offsets, self.at, "right") - 1
        self.context = self.hash(self.at, self.at + CONTEXT)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start])


def no_more_than_two(*keys: np.ndarray) -> np.ndarray:
    """Positions of the first two rows of each combination of ``keys``."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:2] = True
    for key in keys:
        key = key[order]
        new[2:] |= key[2:] != key[:-2]
    return order[new]


def shared_contexts(docs: DataFrame, strings: Strings) -> DataFrame:
    """For each row key the anchor contexts that occur again: key, contexts (packed)."""
    size = docs.select(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = size * 2 // strings.window // ANCHORS + 1

    def contexts_of(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        # Only these two outlive the call; what else the anchors hold is many times the text.
        anchors = Anchors(*strings.read(part.column("text")), strings)
        return anchors.context, part.column("key").to_numpy()[anchors.text]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=1 << 22):
            found = [contexts_of(x) for x in text_slices(iter([part]), limit=1 << 19)]
            context, key = (np.concatenate(x) for x in zip(*found))
            # Two of a kind tell a row that its context repeats within it.
            two = no_more_than_two(context, key)
            context, key = context[two], key[two]
            bucket = (context % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            there, starts = np.unique(bucket[order], return_index=True)
            cuts = np.append(starts, len(order)).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(there, pa.int64())] + [pa.array([x[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                                                 for x in (context, key)], ["bucket", "contexts", "keys"])

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        context = np.concatenate([np.frombuffer(x, np.uint64) for x in rows["contexts"]])
        key = np.concatenate([np.frombuffer(x, np.int64) for x in rows["keys"]])
        order = np.argsort(context, kind="stable")
        context, key = context[order], key[order]
        same = np.concatenate([[False], context[1:] == context[:-1], [False]])
        again = same[1:] | same[:-1]
        context, key = context[again], key[again]
        order = np.lexsort((context, key))
        context, key = context[order], key[order]
        there, starts = np.unique(key, return_index=True)
        cuts = np.append(starts, len(key)).tolist()
        return pd.DataFrame({"key": there, "contexts": [np.unique(context[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]})

    return docs.mapInArrow(send, "bucket long, contexts binary, keys binary").groupBy("bucket").applyInPandas(
        match, "key long, contexts binary").groupBy("key").agg(F.collect_list("contexts").alias("contexts"))


def cut_segments(touched: DataFrame, strings: Strings) -> DataFrame:
    """Segments around the anchors in ``contexts``: key, segment, context, before, starts, places and bytes.

    ``segment`` names the bytes and how they lie around the anchor, ``places`` lists where the row
    has it. A task sends the same bytes twice at most, which is enough to see that they repeat.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[int, int] = {}
        for part in text_slices(batches):
            data, offsets = strings.read(part.column("text"))
            keys, wanted = part.column("key").to_pylist(), part.column("contexts").to_pylist()
            found = Anchors(data, offsets, strings)
            rows = []
            bounds = np.searchsorted(found.text, np.arange(len(keys) + 1))
            for i, key in enumerate(keys):
                mine = np.arange(bounds[i], bounds[i + 1])
                mine = mine[np.isin(found.context[mine], np.concatenate([np.frombuffer(w, np.uint64) for w in wanted[i]]))]
                if not len(mine):
                    continue
                at, first, last = found.at[mine], found.first[mine], found.last[mine]
                name = mix(found.hash(first, last + strings.length) + ((at - first) * 1024 + at - last).astype(np.uint64)).view(np.int64)
                order = np.argsort(name, kind="stable")
                there, begin = np.unique(name[order], return_index=True)
                for segment, places in zip(there.tolist(), np.split(order, begin[1:])):
                    k = places[0]
                    copies = min(len(places), 2 - sent.get(segment, 0))
                    sent[segment] = sent.get(segment, 0) + copies
                    content = data[first[k]:last[k] + strings.length].tobytes()
                    rows.append((key, segment, int(found.context[mine[k]].view(np.int64)), int(at[k] - first[k]),
                                 int(last[k] - first[k]) + 1, copies, (at[places] - offsets[i]).astype(np.int32).tobytes(),
                                 content if copies else None))
            if len(sent) > 1 << 20:
                sent.clear()
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("key", pa.int64()), ("segment", pa.int64()), ("context", pa.int64()), ("before", pa.int32()),
                        ("starts", pa.int32()), ("copies", pa.int32()), ("places", pa.binary()), ("bytes", pa.binary())])
    return touched.select("key", "text", "contexts").mapInArrow(
        cut, "key long, segment long, context long, before int, starts int, copies int, places binary, bytes binary")


def repeated_starts(contents: list[bytes], before: np.ndarray, starts: np.ndarray, strings: Strings) -> np.ndarray:
    """Which strings repeat: a row for each segment, a column for each start.

    Column ``window - 1`` is a start at the anchor itself.
    """
    n, length, window = len(contents), strings.length, strings.window
    width = window - 1 + length
    with tempfile.TemporaryFile() as file:
        for first in range(0, n, BLOCK):
            block = np.full((min(BLOCK, n - first), width), FILL, np.uint8)
            for row, content in enumerate(contents[first:first + BLOCK]):
                begin = window - 1 - before[first + row]
                block[row, begin:begin + len(content)] = np.frombuffer(content, np.uint8)
            block.T.tofile(file)
        file.flush()
        columns = np.memmap(file, np.uint8, "r")
    blocks = [columns[a * width:min(a + BLOCK, n) * width].reshape(width, -1) for a in range(0, n, BLOCK)]
    order, common = np.arange(n), np.zeros(n + 1, np.int16)
    repeated = np.zeros((n, window), bool)
    for column in range(width - 1, -1, -1):
        symbol = np.concatenate([b[column] for b in blocks])[order]
        moved = np.argsort(symbol, kind="stable")
        order, symbol = order[moved], symbol[moved]
        # Neighbours with this byte share what all that lay between them shared, and the byte.
        shared = common[moved]
        apart = np.flatnonzero((symbol[1:] == symbol[:-1]) & (moved[1:] != moved[:-1] + 1)) + 1
        if len(apart):
            between = np.stack([moved[apart - 1] + 1, moved[apart] + 1], axis=1).ravel()
            shared[apart] = np.minimum.reduceat(common, between)[::2]
        shared = np.minimum(shared + 1, length)
        shared[0] = 0
        shared[1:][symbol[1:] != symbol[:-1]] = 0
        common[:n] = shared
        if column < window:
            full = common[:n] == length
            full[:-1] |= full[1:]
            repeated[order[full], column] = True
    place = np.arange(window)
    begin = (window - 1 - before)[:, None]
    return repeated & (place >= begin) & (place < begin + starts[:, None])


def split_ranges(segments: DataFrame, width: int, before: int, strings: Strings) -> DataFrame:
    """The ranges of ``width`` starts in each segment: segment, range, copies and covered.

    Starts are counted back from the anchor. ``covered`` is a hash of the bytes that all strings of
    the range have, so equal strings agree in it. Only what lies in ``ranges``, of ``before`` starts
    each, is split.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "bytes"):
            contents = part.column("bytes").to_pylist()
            data = np.frombuffer(b"".join(contents), np.uint8)
            begin = np.cumsum([0] + [len(c) for c in contents])[:-1]
            up, down = powers(len(data) + 1)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:-1], dtype=np.uint64)])
            starts = part.column("starts").to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(starts)), starts)
            anchor = (begin + part.column("before").to_numpy())[row]
            back = anchor - ragged_index(begin, starts)
            ranges = part.column("ranges")
            wanted = np.repeat(np.arange(len(starts)), ranges.value_lengths().to_numpy()) * strings.length + ranges.flatten().to_numpy()
            chosen = np.isin(row * strings.length + back // before, wanted)
            row, anchor, place = row[chosen], anchor[chosen], back[chosen] // width
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1])
            row, anchor, place = row[new], anchor[new], place[new]
            # From the last start of the range to the end of the string that starts first.
            first, end = anchor - place * width, anchor - place * width - width + 1 + strings.length
            covered = mix((total[end] - total[first]) * down[first] + place.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("segment").take(pa.array(row)), pa.array(place.astype(np.int32)), part.column("copies").take(pa.array(row)),
                 pa.array(covered)], ["segment", "range", "copies", "covered"])

    return segments.select("segment", "before", "starts", "copies", "bytes", "ranges").mapInArrow(
        split, "segment long, range int, copies int, covered long")


def count_strings(segments: DataFrame, strings: Strings) -> DataFrame:
    """What ``find_repeats`` returns, for segments of which too many have the same context.

    Ranges that no other segment shares drop out before they are split further.
    """
    before = strings.window
    rest = segments.withColumn("ranges", F.array(F.lit(0)))
    for width in RANGES:
        ranges = stored(split_ranges(rest, width, before, strings), "ranges")
        again = ranges.groupBy(F.col("covered").alias("same")).agg(F.sum("copies").alias("n")).where("n > 1")
        # The hash keeps the join's own shuffle, which Spark can split.
        shared = ranges.join(again, (F.col("covered") == F.col("same")) & (F.hash("covered") == F.hash("same")))
        shared = shared.groupBy("segment").agg(F.collect_set("range").alias("ranges"))
        rest, before = segments.join(shared, "segment"), width

    @F.pandas_udf("binary")
    def bits(ranges: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(np.isin(np.arange(strings.window)[::-1], back)).tobytes() for back in ranges], dtype=object)

    return shared.select("segment", bits("ranges").alias("repeated"))


def find_repeats(segments: DataFrame, count: int, strings: Strings) -> DataFrame:
    """The repeated starts of each segment that has any: segment, repeated (a packed bit map)."""

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.loc[rows.index.repeat(rows["copies"])]
        found = repeated_starts(rows["bytes"].tolist(), rows["before"].to_numpy(), rows["starts"].to_numpy(), strings)
        some = found.any(axis=1)
        return pd.DataFrame({"segment": rows["segment"].to_numpy()[some], "repeated": [np.packbits(r).tobytes() for r in found[some]]})

    sent = segments.where("copies > 0").select("context", "segment", "before", "starts", "copies", "bytes")
    # At most one in ``SEGMENTS`` segments brings a row, so this table is small.
    large = stored(sent.groupBy("context").agg(F.sum("copies").alias("n")).where(F.col("n") > SEGMENTS).select("context"), "large")
    split = not large.isEmpty()
    usual = sent.join(F.broadcast(large), "context", "left_anti") if split else sent
    found = usual.withColumn("bucket", F.pmod(F.xxhash64("context"), F.lit(count // SEGMENTS + 1))).drop("context").groupBy(
        "bucket").applyInPandas(sort, "segment long, repeated binary").dropDuplicates(["segment"])
    return found.unionByName(count_strings(sent.join(F.broadcast(large), "context", "left_semi"), strings)) if split else found


def covered(places: list[bytes], repeated: list[bytes], strings: Strings) -> list[tuple[int, int]]:
    """The runs of bytes that repeated strings cover, from anchors' places and their bit maps."""
    starts = [(np.frombuffer(p, np.int32)[:, None] - strings.window + 1 + np.flatnonzero(np.unpackbits(np.frombuffer(r, np.uint8)))).ravel()
              for p, r in zip(places, repeated)]
    starts = np.unique(np.concatenate(starts))
    starts = starts[starts % strings.step == 0]
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > strings.length)
    return list(zip(starts[np.append(0, gap + 1)].tolist(), (starts[np.append(gap, len(starts) - 1)] + strings.length).tolist()))


def repeated_spans(docs: DataFrame, strings: Strings = Strings()) -> DataFrame:
    """For the rows of ``docs`` (key, text) with repeated strings: key and the runs they cover, in what ``strings`` reads.

    ``key`` is a hash of the whole row, so rows with one key are copies of each other.
    """
    contexts = shared_contexts(docs, strings)
    touched = docs.join(contexts, "key")
    segments = stored(cut_segments(touched, strings), "segments")
    repeats = find_repeats(segments, segments.agg(F.sum("copies")).first()[0] or 0, strings)

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def runs(places: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b} for a, b in covered(p, r, strings)] for p, r in zip(places, repeated)], dtype=object)

    return segments.select("key", "segment", "places").distinct().join(repeats, "segment").groupBy("key").agg(
        F.collect_list("places").alias("places"), F.collect_list("repeated").alias("repeated")).select(
        "key", runs("places", "repeated").alias("spans"))


def with_key(docs: DataFrame, name: str) -> DataFrame:
    """Add the row hash that ties spans to their documents."""
    return docs.withColumn(name, F.xxhash64("doc_id", "text"))


def without_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """``docs`` with ``text`` cut down to the bytes that no repeated string of ``length`` bytes covers.

    With ``words``, passages of that many words that occur again go as well, however short the words
    are. Both must be longer than an anchor's context: 97 bytes, 17 words. What is left of characters
    that were cut in two is dropped. Null texts stay null.
    """
    key, removed, passages = (free_name(docs, name) for name in ("row_key", "removed", "passages"))
    keyed = with_key(docs, key)
    texts = keyed.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(texts, Strings(length)).select(F.col("key").alias(key), F.col("spans").alias(removed))
    if words:
        found = repeated_spans(texts, Strings(words * CODE, word_codes, CODE))
        spans = spans.join(found.select(F.col("key").alias(key), F.col("spans").alias(passages)), key, "full")
    else:
        spans = spans.withColumn(passages, F.lit(None).cast("array<struct<start:int,end:int>>"))

    @F.pandas_udf("string")
    def keep(texts: pd.Series, runs: pd.Series, coded: pd.Series) -> pd.Series:
        return pd.Series([t if r is None and c is None else kept_bytes(t.encode(), all_runs(t.encode(), r, c)).decode("utf-8", "ignore")
                          for t, r, c in zip(texts, runs, coded)], dtype=object)

    return keyed.join(spans, key, "left").withColumn("text", keep("text", removed, passages)).select(*docs.columns)


def all_runs(content: bytes, removed, coded) -> list[dict]:
    """The runs of bytes in ``removed`` and those of the words in ``coded``, by their start."""
    runs = [] if removed is None else list(removed)
    if coded is not None:
        words = [m.span() for m in WORD.finditer(content)]
        runs += [{"start": words[c["start"] // CODE][0], "end": words[c["end"] // CODE - 1][1]} for c in coded]
    return sorted(runs, key=lambda run: run["start"])


def kept_bytes(content: bytes, removed) -> bytes:
    """``content`` without the runs in ``removed``, which are in order and may overlap."""
    parts, at = [], 0
    for span in removed:
        parts.append(content[at:span["start"]])
        at = max(at, span["end"])
    return b"".join([*parts, content[at:]])


def digest_kept(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): sizes, removed runs and a digest of the bytes kept.

    A null text counts as empty. Repeated rows are copies of each other, so their long texts go
    in all of them. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = with_key(docs, "key")
    spans = repeated_spans(keyed.select("key", "text"))

    @F.pandas_udf("string")
    def digest(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(kept_bytes(t.encode(), r)).hexdigest() for t, r in zip(texts, removed)], dtype=object)

    # Only texts with removed runs are moved to their spans; the others are digested where they lie.
    cut = keyed.join(spans, "key").select("key", digest("text", "spans").alias("cut_sha256"), F.size("spans").cast("long").alias("n"), F.aggregate(
        "spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]).alias("removed")).dropDuplicates(["key"])
    whole = keyed.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha256"))
    return whole.join(cut, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).alias("n_removed"), F.coalesce("n", F.lit(0)).alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur again."""
    return digest_kept(read_table(spark, folder, "documents"))
