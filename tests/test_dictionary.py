"""Spelling suggestions, the reverse dictionary and published pages."""

import os
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from shoresh.operators import glosses, spelling
from shoresh.operators.numbering import numbered
from shoresh.plans import dictionary, maintenance
from shoresh.schemas import ROOT_COLUMNS, ROOTS
from shoresh.sources.json_table import JsonTable
from shoresh.sources.raw_json import parse_roots
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck_rows, spark_rows


def fold(text):
    bare = "".join(c for c in text if not unicodedata.category(c).startswith("M")).strip()
    return bare.translate(str.maketrans("ךםןףץ", "כמנפצ"))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def suggested(missed, roots):
    out = []
    for target, n in missed.items():
        best = min(((edits(fold(target), fold(r)), r) for r in roots if abs(len(fold(target)) - len(fold(r))) < 2), default=(2, None))
        out.append((target, n, best[1], best[0]) if best[0] < 2 else (target, n, None, None))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_suggestions_match_all_roots(spark, name):
    folder = os.path.join(data_dir(), name)
    con = duckdb.connect()
    roots = {r[0] for r in con.sql(f"SELECT root FROM read_parquet('{folder}/roots.parquet')").fetchall()} - {None}
    requests = con.sql(f"SELECT route, target, parent FROM read_parquet('{folder}/browse_requests.parquet')").fetchall()
    missed = Counter(t for route, t, parent in requests if t is not None and (
        (route == "root_read" and t not in roots) or (route == "roots_view" and not parent and not any(r.startswith(t) for r in roots))))
    assert_same_rows(spark_rows(dictionary.spelling_suggestions(spark, folder)), suggested(missed, roots))


def test_suggestions_for_odd_spellings(spark):
    roots = ["אב", "אבן", "אבנ", "בן ", "ג", "aa", "", "b́a", "𐤀𐤁", "אב"]
    texts = ["אבן", "אבמ", "בנ", "", "x", "bab", "𐤀", "aaaa", "　bá", "ְ", "ז" * 300]
    frame = spark.createDataFrame([(t, 1) for t in texts], "target string, n_requests long")
    found = spelling.suggestions(frame, spark.createDataFrame([(r,) for r in [*roots, None]], "root string"))
    assert_same_rows(spark_rows(found), suggested(dict.fromkeys(texts, 1), roots))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_gloss_words(spark, tmp_path, name):
    folder, location = os.path.join(data_dir(), name), str(tmp_path / "index")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW roots AS SELECT * FROM read_parquet('{folder}/roots.parquet')")
    expected = duck_rows(con, dictionary.GLOSS_WORD_INDEX_SQL)
    assert_same_rows(spark_rows(dictionary.gloss_word_index(spark, folder, location)), expected)
    common = max(expected, key=lambda r: r[3])[0]
    alone = glosses.read_word(spark, location, common)
    assert_same_rows(spark_rows(alone), [r for r in expected if r[0] == common])
    plan = alone._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", plan) and "EqualTo(word," in plan


def nearest_glosses(rows):
    """For every root, level by level up the tree until each gloss is found."""
    own, parents = defaultdict(set), defaultdict(set)
    for root, parent, *values in rows:
        parents[root].add(parent)
        for field, value in zip(glosses.GLOSSES, values):
            if value is not None:
                own[root, field].add(value)
    out = []
    for root in parents:
        for field in glosses.GLOSSES:
            level, seen, depth = {root}, {root}, 0
            while level and not any((r, field) in own for r in level):
                level = {p for r in level for p in parents[r] if p in parents} - seen
                seen |= level
                depth += 1
            if level:
                out.append((root, field, min(v for r in level for v in own.get((r, field), ())), depth))
    return out


def test_inherited_glosses(spark, small_folder, tmp_path):
    """Also on made-up rows with a cycle, several parents and a tie."""
    rows = duckdb.sql(f"SELECT {', '.join(ROOT_COLUMNS)} FROM read_parquet('{small_folder}/roots.parquet')").fetchall()
    odd = [("a", "b", None, None, None, "x"), ("b", "c", None, None, None, None), ("c", "a", "go", None, None, None), ("d", "a", None, "o", "", None),
           ("d", "b", None, None, None, None), ("e", "d", None, None, None, None), ("e", None, None, None, None, None), ("f", "f", None, None, None, None),
           ("g", "e", None, None, None, None), ("g", "h", None, None, None, None), ("h", "i", None, None, None, None), ("i", "ט", "all", "b", None, None)]
    for table in (rows, odd + odd):
        folder = tmp_path / str(len(table))
        spark.createDataFrame(table, ROOTS).write.parquet(str(folder / "roots.parquet"))
        assert_same_rows(spark_rows(dictionary.inherited_glosses(spark, str(folder))), nearest_glosses(table))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_merged_entries(spark, name, tmp_path):
    def bare(text):
        return None if text is None else "".join(c for c in text if not unicodedata.category(c).startswith("M")).strip()

    folder, location = os.path.join(data_dir(), name), str(tmp_path / "entries")
    records = spark_rows(parse_roots(spark.read.parquet(f"{folder}/lexicon_files.parquet"))[0].select(*ROOT_COLUMNS))
    stored = duckdb.sql(f"SELECT {', '.join(ROOT_COLUMNS)} FROM read_parquet('{folder}/roots.parquet')").fetchall()
    entries = defaultdict(lambda: [set() for _ in ROOT_COLUMNS])
    for row in [*records, *stored]:
        if bare(row[0]):
            for values, value in zip(entries[bare(row[0])], (row[0], bare(row[1]), *row[2:])):
                values.add(value)
    children = Counter(p for values in entries.values() for p in values[1])
    expected = [(e, *[tuple(sorted(v - {None})) for v in values], children[e]) for e, values in entries.items()]
    assert_same_rows(spark_rows(dictionary.lexicon_merge(spark, folder, location)), expected)


def test_pages_come_from_the_stored_table(spark, small_folder, tmp_path):
    location = str(tmp_path / "lexicon")
    pages = spark_rows(dictionary.lexicon_publish(spark, small_folder, location))
    stored = spark_rows(JsonTable(spark, f"{location}/roots", ROOTS).read())
    children = Counter(r[1] for r in stored)
    letters = {r[0] for r in duckdb.sql(f"SELECT letter FROM read_parquet('{small_folder}/letters.parquet')").fetchall()}
    expected = []
    for letter in letters:
        page = sorted((r for r in stored if r[0].startswith(letter)), key=lambda r: [(v is not None, v or "") for v in r])
        for n, r in enumerate(page, 1):
            kind = None if r[1] is None else "letter" if len(r[1]) == 1 else "root"
            expected.append((letter, n, r[0], r[1], kind, *r[2:], children[r[0]], children[r[0]] == 0))
    assert len(expected) > len(stored) / 2
    assert_same_rows(pages, expected)
    letter = Counter(e[0] for e in expected).most_common(1)[0][0]
    page = dictionary.letter_page(spark, location, letter)
    assert spark_rows(page.select("position", "root")) == [e[1:3] for e in sorted(expected, key=lambda e: e[1]) if e[0] == letter]
    assert "PartitionFilters: [isnotnull(page" in page._jdf.queryExecution().toString()
    assert dictionary.letter_page(spark, location, "none").count() == 0


def test_published_table_holds_imports_and_edits(spark, small_folder, tmp_path):
    """The stored table equals one built with the single jobs' SQL over roots and accepted records."""
    location = str(tmp_path / "lexicon")
    dictionary.lexicon_publish(spark, small_folder, location)
    files = spark.read.parquet(f"{small_folder}/lexicon_files.parquet")
    records = [r for r in spark_rows(parse_roots(files)[0].select(*ROOT_COLUMNS)) if r[0] is not None]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW root_changes AS SELECT * FROM read_parquet('{small_folder}/root_changes.parquet')")
    con.execute(f"CREATE TABLE roots AS SELECT root, parent, action, object, abstract, definition FROM read_parquet('{small_folder}/roots.parquet')")
    con.executemany("INSERT INTO roots VALUES (?, ?, ?, ?, ?, ?)", [list(r) for r in records])
    assert_same_rows(spark_rows(JsonTable(spark, f"{location}/roots", ROOTS).read()),
                     duck_rows(con, maintenance.APPLY_ROOT_CHANGES_SQL))


def test_numbers_restart_in_each_group(spark):
    rows = [(g, n * 7 % 1000) for n in range(1000) for g in (["a"] if n % 10 else ["a", "b", None])]
    frame = numbered(spark.createDataFrame(rows, "g string, v long").repartition(16), [F.desc("v")], group="g", out="at")
    expected, seen = [], defaultdict(int)
    for g, v in sorted(rows, key=lambda r: -r[1]):
        seen[g] += 1
        expected.append((g, v, seen[g]))
    assert_same_rows(spark_rows(frame), expected)
