"""Small hand-made lexicon and users tables with known answers, one test per rule."""

import pytest
from pyspark.sql import functions as F

from shoresh.operators import access, hierarchy, keyed, lookup
from shoresh.schemas import LETTERS, ROOTS, USERS

# Glyphs lie outside the Basic Multilingual Plane; gimel has no children. The definition
# column carries a row label; r5 lies outside its parent's prefix, r7's parent ends in a
# final form and r8 is an orphan.
LETTER_ROWS = [("א", "𐤀", "aleph", "ox", "head of an ox"), ("ב", "𐤁", "bet", "house", "floor plan"),
               ("ג", "𐤂", "gimel", "camel", "long neck")]
ROOT_ROWS = [("אב", "א", None, "father", None, "r1"), ("אד", "א", None, "mist", None, "r2"),
             ("אבד", "אב", "perish", None, None, "r3"), ("אבה", "אב", None, None, "consent", "r4"),
             ("יאב", "אב", "long for", None, None, "r5"), ("בן", "ב", None, "son", None, "r6"),
             ("בנה", "בן", "build", None, None, "r7"), ("גמל", "גם", None, "camel", None, "r8")]
USER_ROWS = [(1, "ada", "pw-1", "admin"), (2, "bo", "pw-2", "registered"), (3, "bo", "pw-3", "registered"),
             (4, "cy", "", "registered"), (7, "di", "pw-7", "registered"), (7, "di", "pw-7", "registered")]


@pytest.fixture(scope="module")
def letters(spark):
    return spark.createDataFrame(LETTER_ROWS, LETTERS)


@pytest.fixture(scope="module")
def roots(spark):
    return spark.createDataFrame(ROOT_ROWS, ROOTS)


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame(USER_ROWS, USERS)


def labels(df):
    return [(r["definition"], r["root_count"]) for r in df.collect()]


def test_letters_list_counts(letters, roots):
    out = hierarchy.list_letters(letters, roots).collect()
    assert [(r["name"], r["root_count"]) for r in out] == [("aleph", 2), ("bet", 1), ("gimel", 0)]


def test_roots_list_by_count_descending(roots):
    out = labels(hierarchy.list_roots(roots, "root_count", "DSC"))
    assert out[:2] == [("r1", 3), ("r6", 1)]
    assert sorted(out[2:]) == [(f"r{i}", 0) for i in (2, 3, 4, 5, 7, 8)]
    assert [r for r, _ in out[2:]] == ["r3", "r4", "r2", "r7", "r8", "r5"]


@pytest.mark.parametrize("prefix,expected", [
    ("א", [("r1", 3), ("r3", 0), ("r4", 0), ("r2", 0)]),
    ("אב", [("r1", 3), ("r3", 0), ("r4", 0)]),
    ("בן", [("r6", 1)]),
    ("%", []),
])
def test_roots_by_prefix(roots, prefix, expected):
    assert labels(hierarchy.browse_roots(roots, prefix=prefix)) == expected


def test_empty_prefix_keeps_everything(roots):
    assert len(labels(hierarchy.browse_roots(roots, prefix=""))) == 8


def test_roots_by_parent_replaces_prefix(roots):
    assert labels(hierarchy.browse_roots(roots, prefix="ב", parent="אב")) == [("r3", 0), ("r4", 0), ("r5", 0)]
    assert labels(hierarchy.browse_roots(roots, parent="א")) == [("r1", 3), ("r2", 0)]


def test_root_counts_filter_on_root_before_grouping(roots):
    out = {r["parent"]: r["root_count"] for r in hierarchy.counts_by_prefix(roots, "א").collect()}
    assert out == {"א": 2, "אב": 2}


def test_classify_nodes(roots):
    out = {r["root"]: (r["parent_kind"], r["is_leaf"]) for r in hierarchy.classify_nodes(roots).collect()}
    assert {k for k, (kind, _) in out.items() if kind == "letter"} == {"אב", "אד", "בן"}
    assert {k for k, (_, leaf) in out.items() if not leaf} == {"אב", "בן"}


def test_parent_kind_counts_code_points(spark):
    rows = [("x", "אָ"), ("y", None), ("z", ""), ("w", "𐤀")]
    df = spark.createDataFrame(rows, "root string, parent string")
    out = {r["root"]: r["parent_kind"] for r in hierarchy.classify_nodes(df).collect()}
    assert out == {"x": "root", "y": None, "z": "root", "w": "letter"}


def test_delete_root_keeps_children(roots, letters):
    keys = roots.sparkSession.createDataFrame([("אב",)], "root string")
    left = keyed.delete_keys(roots, keys, "root")
    assert left.count() == 7
    counts = {r["letter"]: r["root_count"] for r in hierarchy.list_letters(letters, left).collect()}
    assert counts["א"] == 1


@pytest.mark.parametrize("column,direction", [("col", "ASC"), ("root", "up"), ("root", "aſc")])
def test_bad_sort_is_rejected(roots, column, direction):
    with pytest.raises(ValueError):
        hierarchy.browse_roots(roots, column=column, direction=direction)


def test_sort_aliases(roots):
    out = labels(hierarchy.browse_roots(roots, prefix="א", column="root count", direction="desc"))
    assert out[0] == ("r1", 3)


def test_users_lookup_policies(spark, users):
    ids = spark.createDataFrame([(7,), (5,), (None,)], "target_id bigint")
    out = {r["target_id"]: r["found"] for r in
           lookup.lookup(ids, "target_id", users, "id", ["name", "role"], "any").collect()}
    assert out == {7: True, 5: False, None: False}
    names = spark.createDataFrame([("ada",), ("bo",), ("di",)], "username string")
    out = {r["username"]: r["found"] for r in
           lookup.lookup(names, "username", users, "name", ["id"], "unique").collect()}
    assert out == {"ada": True, "bo": False, "di": False}


def test_next_id(spark, users):
    assert spark.range(1).select(keyed.next_id_value(users)).first()[0] == 8
    fewer = users.where(F.col("id") != 7)
    assert spark.range(1).select(keyed.next_id_value(fewer)).first()[0] == 5
    empty = spark.createDataFrame([], USERS)
    assert spark.range(1).select(keyed.next_id_value(empty)).first()[0] == 1


def test_insert_upsert_delete(spark, users):
    change = spark.createDataFrame([(1, "create", -1, "ed", "pw", "registered")],
                                   "seq long, op string, id long, name string, password string, role string")
    inserted = users.distinct().unionByName(keyed.assign_new_ids(change, users).select(*USERS.fieldNames()))
    assert sorted(r["id"] for r in inserted.collect()) == [1, 2, 3, 4, 7, 8]
    def row(i):
        return spark.createDataFrame([(i, "x", "y", "registered")], USERS)

    assert keyed.upsert(users, row(7), "id", USERS.fieldNames()).count() == 5
    assert keyed.upsert(users, row(5), "id", USERS.fieldNames()).count() == 6

    def keys(i):
        return spark.createDataFrame([(i,)], "id long")

    assert keyed.delete_keys(users, keys(7), "id").count() == 4
    assert keyed.delete_keys(users, keys(5), "id").count() == 6


def test_generated_ids_are_contiguous_across_buckets(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("seq"))
    out = keyed.number_rows(rows, "seq", F.lit(101).cast("bigint"), buckets=16).collect()
    pairs = sorted((r["seq"], r["id"]) for r in out)
    assert [i for _, i in pairs] == list(range(101, 5101))


def test_check_credentials(spark, users):
    # Made-up login attempts for the test.
    attempts = spark.createDataFrame(
        [(1, "ada", "pw-1"), (2, "ada", "x"), (3, "bo", "pw-2"), (4, "cy", ""), (5, "cy", None), (5, "cy", None)],
        "attempt_id long, username string, password string")
    out = {r["attempt_id"]: (r["status"], r["role"]) for r in access.check_credentials(attempts, users).collect()}
    assert out == {1: ("ok", "admin"), 2: ("incorrect_password", None), 3: ("user_not_found", None),
                   4: ("ok", "registered"), 5: ("incorrect_password", None)}


def test_check_permissions(spark, users):
    requests = spark.createDataFrame(
        [(1, "ada", "delete", 2), (2, "cy", "delete", 2), (3, "cy", "list", 4), (4, "", "list", 1),
         (5, "", "read", 1), (6, "cy", None, 4), (7, "ada", "export", 1)],
        "request_id long, username string, action string, target_id long")
    out = {r["request_id"]: (r["decision"], r["is_self"]) for r in access.check_permissions(requests, users).collect()}
    assert out == {1: ("allowed", False), 2: ("not_admin", False), 3: ("allowed", True),
                   4: ("not_logged_in", False), 5: ("allowed", False), 6: ("not_admin", True),
                   7: ("allowed", True)}


def test_users_list_drops_copies_and_passwords(spark, tmp_path):
    import os

    from shoresh.plans import accounts

    folder = tmp_path / "tables"
    folder.mkdir()
    spark.createDataFrame(USER_ROWS, USERS).coalesce(1).write.parquet(str(folder / "accounts.parquet"))
    out = accounts.users_list(spark, str(folder)).collect()
    assert [r["id"] for r in out] == [1, 2, 3, 4, 7]
    assert "password" not in out[0].asDict()
    assert os.path.isdir(folder / "accounts.parquet")
