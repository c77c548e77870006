"""Archives are written and read back whole, with records and their look-alikes inside payloads."""

import base64
import hashlib
import os
import random

import pytest

from shoresh.llm import web_archives

SCHEMA = "page_id long, url string, html string, digest string, First int"


def look_alike(length: int) -> str:
    """Text made up to look like the start of a record."""
    return f"\r\n\r\nWARC/1.1\r\nContent-Length: {length}\r\n\r\n"


@pytest.fixture(scope="module")
def pages():
    draw = random.Random(5)
    parts = ["abc é\r\n", "\r\n\r\n", "WARC/1.", "\x00", "x" * 50]

    def html(n: int) -> str:
        return "".join(draw.choice([*parts, look_alike(draw.randint(0, 200))]) for _ in range(n))

    rows = [(n, f"http://example.org/{n} WARC/1.0\r\n", html(2000 if n % 60 == 0 else draw.choice([0, 1, 3, 40]))) for n in range(200)]
    return [*rows, (500, None, None), (501, "", "a" * 400_000), (None, "u", "abc"), (None, "u", rows[60][2]), rows[60]]


def described(rows: list[tuple]) -> list[tuple]:
    first: dict[str, int] = {}
    for page_id, _, html in rows:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    out = []
    for page_id, _, html in rows:
        data, original = (html or "").encode(), first.get(html or "", page_id)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        same = original == page_id
        out.append((page_id, len(data), digest, "response" if same else "revisit", None if same else original, data if same else b""))
    return sorted(out, key=repr)


@pytest.mark.parametrize("split_bytes", [20_000, 1 << 27])
def test_round_trip(spark, pages, split_bytes):
    """Also where files are read in so many parts that a payload runs through several."""
    path = web_archives.scratch_path(spark, "archives")
    frame = spark.createDataFrame([(*row, "x", 1) for row in pages], SCHEMA)
    web_archives.write_archives(frame.repartition(2), path)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        found = []
        for row in web_archives.read_archives(spark, path).collect():
            ids = [int(name[10:-1]) if name and name != "<urn:page:>" else None for name in (row["record_id"], row["refers_to"])]
            found.append((ids[0], row["payload_bytes"], row["payload_digest"], row["record_type"], ids[1], bytes(row["payload"])))
            assert "\n" not in row["target_uri"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert sorted(found, key=repr) == described(pages)


def test_foreign_and_damaged_archives(spark, tmp_path):
    """Records of other kinds are read; what follows a cut-off record or other text isn't."""
    def record(kind: str, body: str) -> bytes:
        return f"WARC/1.0\r\nwarc-type: {kind}\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()

    files = {"good": record("warcinfo", "software: x\r\n") + record("metadata", "") + record("resource", look_alike(3)),
             "cut": record("resource", "whole") + record("resource", "cut off")[:-9],
             "other": b"no archive\n", "late": b"x" + record("resource", "after other text"), "empty": b""}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    found = {(r["record_type"], bytes(r["payload"])) for r in web_archives.read_archives(spark, os.fspath(tmp_path)).collect()}
    assert found == {("warcinfo", b"software: x\r\n"), ("metadata", b""), ("resource", look_alike(3).encode()), ("resource", b"whole")}


def test_no_pages(spark, pages):
    path = web_archives.scratch_path(spark, "archives")
    web_archives.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert web_archives.read_archives(spark, path).count() == 0
