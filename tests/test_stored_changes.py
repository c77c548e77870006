"""Jobs at one location build on what earlier ones stored, and none overwrites another's change."""

import os

import pytest
from pyspark.sql import functions as F

from shoresh.plans import accounts, imports, maintenance
from shoresh.schemas import USERS
from shoresh.sources.json_table import CommitConflict, JsonTable, change_table
from tests.helpers import assert_same_rows, spark_rows

ROWS = [(1, "ada", "made-up", "admin"), (2, "בן", None, "registered")]


def test_an_import_keeps_earlier_deletions(spark, small_folder, tmp_path):
    location = str(tmp_path / "roots")
    kept = maintenance.roots_delete(spark, small_folder, location).count()
    records = imports.lexicon_import_roots(spark, small_folder, location).count()
    assert records > 0
    assert maintenance.roots_insert(spark, small_folder, location).count() == kept + records + spark.read.parquet(
        os.path.join(small_folder, "root_changes.parquet")).where("op = 'create'").count()


def test_each_batch_of_letters_stays(spark, small_folder, tmp_path):
    location = str(tmp_path / "letters")
    first = maintenance.letters_insert(spark, small_folder, location).count()
    second = maintenance.letters_insert(spark, small_folder, location).count()
    assert second - first == first - spark.read.parquet(os.path.join(small_folder, "letters.parquet")).count() > 0


def test_a_change_committed_meanwhile_is_not_lost(spark, tmp_path):
    store = JsonTable(spark, str(tmp_path / "users"), USERS)
    rows = spark.createDataFrame(ROWS, USERS)

    def slow(current):
        change_table(store, rows, lambda stored: stored.where("id = 1"))
        return current.where("id = 2")

    with pytest.raises(CommitConflict):
        change_table(store, rows, slow)
    assert spark_rows(store.read()) == [ROWS[0]]


def test_rows_added_without_writing_the_table_again(spark, tmp_path):
    store = JsonTable(spark, str(tmp_path / "users"), USERS)
    rows = spark.createDataFrame(ROWS, USERS)
    for _ in range(3):
        added = store.replace(rows, keep=True)
    assert_same_rows(spark_rows(added), ROWS * 3)
    assert store.replace(store.read().distinct()).count() == 2


def lifecycle_table(stored, lines, changes):
    """The four steps on plain rows. ``stored`` and ``lines`` are (id, name, password, role)."""
    rows = set([*stored, *lines])
    complete = [c for c in sorted(changes) if None not in c[2:]]
    creates = [c for c in complete if c[1] == "create"]
    top = max([r[0] for r in rows if r[0] is not None] + [c[2] for c in creates])
    rows = list(rows)
    for _, _, key, *values in creates:
        top += key == -1
        rows.append((top if key == -1 else key, *values))
    latest = {c[2]: c[2:] for c in complete if c[1] == "update" and c[2] != -1}
    rows = [r for r in set(rows) if r[0] not in latest] + list(latest.values())
    gone = {c[2] for c in changes if c[1] == "delete"}
    return [(r[0], r[1], r[3]) for r in set(rows) if r[0] is None or r[0] not in gone]


def test_lifecycle_goes_on_where_it_stopped(spark, tmp_path):
    """All users, lines and changes are made up."""
    folder, location = str(tmp_path), str(tmp_path / "stored")
    stored = [(1, "ada", "a", "admin"), (1, "ada", "a", "admin"), (2, "ben", "b", "registered"), (None, "no id", None, None), (3, "cy", "c", "x")]
    lines = ['{"id": 9, "name": "loaded", "password": "l", "role": "registered"}', '{"id": "4", "name": "text id"}', "", '{"id": 5, "na']
    changes = [(5, "create", -1, "new", "n", "registered"), (2, "create", -1, "first", "f", "registered"), (7, "create", 3, "again", "p", "r"),
               (1, "delete", 2, None, None, None), (3, "update", 9, "loaded", "other", "registered"), (4, "update", 11, "newest", "q", "admin"),
               (6, "update", 2, "ben", "z", "admin"), (8, "update", 1, None, "z", "admin"), (9, "Delete", 1, None, None, None)]
    spark.createDataFrame(stored, USERS).write.parquet(f"{folder}/accounts.parquet")
    spark.createDataFrame([("f", n, line) for n, line in enumerate(lines)], "file_name string, line_no long, line string").write.parquet(
        f"{folder}/account_lines.parquet")
    spark.createDataFrame(changes, "seq long, op string, id long, name string, password string, role string").write.parquet(
        f"{folder}/account_changes.parquet")
    expected = lifecycle_table(stored, [(9, "loaded", "l", "registered"), (None, "text id", None, None)],
                               changes)
    assert_same_rows(spark_rows(maintenance.users_lifecycle(spark, folder)), expected)
    for steps in (1, 3, None, None):
        listed = maintenance.users_lifecycle(spark, folder, location, stop_after=steps)
    assert_same_rows(spark_rows(listed), expected)
    assert [r[0] for r in spark_rows(listed)] == sorted((r[0] for r in expected), key=lambda i: (i is not None, i))
    assert JsonTable(spark, location, USERS).version() == 4
    rejected = spark.read.json(JsonTable(spark, location + "_quarantine", USERS).latest()["path"])
    assert [r["line"] for r in rejected.select(F.col("line")).collect()] == [lines[3]]
    assert accounts.users_list(spark, folder, location=location).count() == len(expected)
