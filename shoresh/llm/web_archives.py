"""Web archives (WARC): pages written as records, and archives of any size read back in parallel.

Pages with equal payloads are stored once: the one with the smallest page_id becomes a response
record and the others revisit records that refer to it.

A WARC file has no index, and the text that starts a record may also stand inside a payload, so a
task that reads the middle of a file can't tell records from look-alikes. Each task therefore takes
every place that looks like a record as a candidate and notes where that record would end and its
successor start. Following these links from the start of the file, by pointer jumping, reaches
exactly the true records; whatever else looks like one is part of a payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoresh.llm.tables import stored
from shoresh.session import checkpoint_dir, scratch_path
from shoresh.sources.tables import read_table

#: What every record starts with, whatever its minor version.
MAGIC = "WARC/1."
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELD = re.compile(rb"(?m)^([^:\r\n]+):[ \t]*(.*?)[ \t]*\r?$")

RECORD = ("record_type string, record_id string, target_uri string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary")
#: A piece that holds its whole record has the record's columns; its text is before, payload and after.
PIECES = f"file string, split long, at long, size long, span long, before binary, after binary, {RECORD}"
OWNERS = "file string, split long, at long, start long, size long, span long, record long"


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 in base 32: twelve digits for every fifteen, in the alphabet that archives use."""
    parts = [F.lpad(F.conv(F.substring(digest, at, size), 16, 32), size * 4 // 5, "0") for at, size in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def archive_records(pages: DataFrame, date: str, least_bytes: int = 0) -> DataFrame:
    """One WARC record for each page, without the blank lines that end it."""
    named = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    first = stored(named.where(F.octet_length("html") >= least_bytes).groupBy(F.col("digest").alias("same"))
                   .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                   .where("copies > 1 AND first IS NOT NULL").drop("copies"), "repeated_payloads")
    # Stored first, so that Spark knows its size and moves no page for a short list of repeated payloads.
    # Comparing the hashes as well lets Spark split the partition of a payload that very many pages share.
    same = (F.col("digest") == F.col("same")) & (F.xxhash64("digest") == F.xxhash64("same"))
    joined = named.join(first, same, "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    # A header holds no line ends, and no text that starts a record.
    url = F.replace(F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]+", "%20"), F.lit(MAGIC), F.lit("WARC%2F1."))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    header = F.concat(
        F.lit(f"{MAGIC}1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), record_name(F.col("page_id")), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32(F.col("digest")),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), record_name(F.col("first")),
                                 F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    return joined.select(F.concat(header, block).alias("record"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str | None = None) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to uncompressed archives in the new folder ``path``.

    A null html counts as empty. Of rows whose html has the same bytes, at least ``least_bytes``,
    those with the smallest page_id are response records; the others, and any without a page_id,
    revisit it. White space in a url is written as %20. Other columns are ignored.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    # A text file whose rows end with blank lines in place of a line end is an archive, byte for byte.
    archive_records(pages, date, least_bytes).write.option("lineSep", "\r\n\r\n").text(path)


def fields(header: bytes) -> dict[bytes, bytes]:
    """Header fields by lower-case name."""
    return {name.strip().lower(): value for name, value in FIELD.findall(header)}


def record_length(text: bytes) -> int | None:
    """Length of the record that ``text`` starts, blank lines included, if that is a record's header."""
    end = text.find(b"\r\n\r\n")
    length = fields(text[:end]).get(b"content-length", b"") if end >= 0 else b""
    return end + 4 + int(length) + 4 if length.isdigit() and len(length) < 18 else None


def parse_record(text: bytes) -> tuple | None:
    """The columns of ``RECORD``, or nothing if ``text`` ends within the record."""
    end = text.find(b"\r\n\r\n") + 4
    header = fields(text[:end])
    length = int(header[b"content-length"])
    if len(text) < end + length:
        return None
    payload, declared = text[end:end + length], None
    if header.get(b"content-type", b"").startswith(b"application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        declared = fields(http).get(b"content-length")
    kind, size = header.get(b"warc-type", b"").decode(), len(payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if kind == "revisit":
        size = int(declared) if declared and declared.isdigit() else None
        digest = header.get(b"warc-payload-digest", b"").decode().removeprefix("sha1:") or None
    named = [header.get(name) for name in (b"warc-record-id", b"warc-target-uri", b"warc-refers-to")]
    return (kind, *[None if value is None else value.decode(errors="replace") for value in named], size, digest, payload)


def arrow_rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """``rows`` under a schema of strings, longs and binaries."""
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(column.split() for column in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, kind in zip(zip(*rows), types)], list(names))


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut before each text that may start a record, with the length that record would have.

    ``at`` is a piece's place in its split of the file, ``size`` its length and ``span`` that of the record.
    """
    chunks = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("text"))
    no_record = (None,) * len(RECORD.split(", "))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, at = None, 0
        for batch in batches:
            rows = []
            for file, split, text in zip(*(column.to_pylist() for column in batch.columns)):
                starts_file = here != (file, split) and split == 0
                if here != (file, split):
                    here, at = (file, split), 0
                # What comes before the first such text in a file, usually nothing, starts no record.
                text = text if starts_file else MAGIC.encode() + text
                span = None if starts_file else record_length(text)
                if span and span <= len(text):
                    record = parse_record(text)
                    end = span - 4
                    rows.append((file, split, at, len(text), span, text[:end - len(record[-1])], text[end:], *record))
                elif text:
                    rows.append((file, split, at, len(text), span, text, b"", *no_record))
                at += len(text)
            if rows:
                yield arrow_rows(rows, PIECES)

    return chunks.mapInArrow(cut, PIECES)


def successors(starts: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Position of each candidate's successor in the sorted ``starts``, or -1."""
    at = np.minimum(np.searchsorted(starts, starts + spans), len(starts) - 1)
    return np.where((spans > 0) & (starts[at] == starts + spans), at, -1)


def ways_out(links: pd.DataFrame) -> pd.DataFrame:
    """For each candidate of one split, the place after the split that its chain leads to, if it does."""
    links = links.sort_values("start")
    starts, spans = links["start"].to_numpy(), links["span"].fillna(0).to_numpy(np.int64)
    after = successors(starts, spans)
    last = np.where(after >= 0, after, np.arange(len(after)))
    while (last[last] != last).any():
        last = last[last]
    out = pd.DataFrame({"file": links["file"], "start": starts, "leads_to": starts[last] + spans[last]})
    return out[spans[last] > 0]


def reached_splits(links: DataFrame) -> DataFrame:
    """(file, start): where the chain from the start of each file first enters each of its splits.

    Every pass doubles the length of the jumps, so a file of n splits takes about log2(n) passes.
    """
    jumps = links.groupBy("file", "split").applyInPandas(ways_out, "file string, start long, leads_to long").checkpoint()
    reached = links.select("file", F.lit(0).cast("long").alias("start")).distinct().checkpoint()
    known = reached.count()
    while True:
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("leads_to").alias("start"))
        reached = reached.union(further).distinct().checkpoint()
        if (now := reached.count()) == known:
            return reached
        known = now
        onward = jumps.select("file", F.col("start").alias("leads_to"), F.col("leads_to").alias("onward"))
        jumps = jumps.join(onward, ["file", "leads_to"]).select("file", "start", F.col("onward").alias("leads_to")).checkpoint()


def records_in_split(links: pd.DataFrame) -> pd.DataFrame:
    """For each piece of one split, the start of the last true record at or before it."""
    links = links.sort_values("start")
    starts = links["start"].to_numpy()
    spans = links["span"].fillna(0).to_numpy(np.int64)
    after = successors(starts, spans)
    true = links["entered"].to_numpy(bool) & (spans > 0)
    for at in np.flatnonzero(true).tolist():
        while (at := after[at]) >= 0 and spans[at] > 0:
            true[at] = True
    record = np.maximum.accumulate(np.where(true, starts, -1))
    return links.drop(columns="entered").assign(record=pd.Series(record, links.index).where(record >= 0))


def owners(pieces: DataFrame) -> DataFrame:
    """Every piece's place in its file, ``start``, and the start of the record it belongs to, ``record``."""
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    lengths = pieces.groupBy("file", "split").agg(F.max(F.col("at") + F.col("size")).alias("length"))
    before = lengths.select("file", "split", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("before"))
    links = pieces.select("file", "split", "at", "size", "span").join(before, ["file", "split"]).select(
        "file", "split", "at", (F.col("before") + F.col("at")).alias("start"), "size", "span").checkpoint()
    entered = reached_splits(links).withColumn("entered", F.lit(True))
    marked = (links.join(entered, ["file", "start"], "left").fillna(False, ["entered"])
              .groupBy("file", "split").applyInPandas(records_in_split, OWNERS).checkpoint())
    # A payload may run on through the following splits.
    last = marked.groupBy("file", "split").agg(F.max("record").alias("last"))
    carried = last.select("file", "split", F.max("last").over(earlier).alias("carried"))
    return marked.join(carried, ["file", "split"]).withColumn("record", F.coalesce("record", "carried")).where("record IS NOT NULL")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed archives in ``path``, in no order.

    Returns record_type, record_id, target_uri, refers_to, payload_bytes, payload_digest (SHA-1 in
    base 32) and payload. Size and digest are those of the payload read, and for revisit records,
    which hold none, those of the payload they stand for. The payload of an HTTP message is its body
    as transferred. Reading a file ends where no record follows: at its end, at a record that is cut
    off, or at text that isn't a record. A file without records gives no rows.
    """
    checkpoint_dir(spark)
    pieces = stored(candidates(spark, path), "archive_pieces", compression="zstd")
    places = stored(owners(pieces), "archive_places")
    place = ["file", "split", "at"]
    alone = (F.col("start") == F.col("record")) & (F.col("span") <= F.col("size"))
    whole = pieces.join(places.where(alone).select(*place), place)
    # Payloads that hold text like the start of a record are put together again. Their pieces are listed in a table
    # of their own: where they are few, Spark sees that and doesn't move all texts to find them.
    parts = stored(places.where(~F.coalesce(alone, F.lit(False))).select(*place, "start", "record"), "archive_parts")
    text = F.concat("before", F.coalesce("payload", F.lit(b"")), "after").alias("text")
    joined = (pieces.select(*place, text).join(parts, place).groupBy("file", "record")
              .agg(F.sort_array(F.collect_list(F.struct("start", "text"))).alias("parts")).select(F.col("parts.text").alias("texts")))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for texts in batch.column("texts").to_pylist() if (row := parse_record(b"".join(texts)))]
            if rows:
                yield arrow_rows(rows, RECORD)

    return whole.select(*[column.split()[0] for column in RECORD.split(", ")]).union(joined.mapInArrow(parse, RECORD))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back, and list what each page's record says."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return read_archives(spark, path).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                             page("refers_to").alias("refers_to"))
