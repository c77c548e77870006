"""Jobs checked against plain-Python versions that apply the rules one row at a time."""

import json

import pytest

from shoresh.plans import imports, maintenance
from shoresh.sources.tables import read_table
from tests.helpers import assert_same_rows, spark_rows

VALID_OPS = ("create", "update", "delete")


def _rows(spark, folder, name):
    return [r.asDict() for r in read_table(spark, folder, name).collect()]


def simulate_account_changes(accounts, changes):
    table = list(dict.fromkeys((a["id"], a["name"], a["password"], a["role"]) for a in accounts))
    valid = []
    for c in changes:
        op = c["op"]
        if op not in VALID_OPS or c["id"] is None:
            continue
        if op in ("create", "update") and None in (c["name"], c["password"], c["role"]):
            continue
        if op in ("update", "delete") and c["id"] == -1:
            continue
        valid.append(c)
    ids = [r[0] for r in table if r[0] is not None] + [c["id"] for c in valid if c["id"] != -1]
    nxt = max(ids, default=0) + 1
    for c in sorted(valid, key=lambda c: c["seq"]):
        cid = c["id"]
        if c["op"] == "create" and cid == -1:
            cid, nxt = nxt, nxt + 1
        row = (cid, c["name"], c["password"], c["role"])
        if c["op"] == "create":
            table.append(row)
        elif c["op"] == "update":
            table = [r for r in table if r[0] != cid] + [row]
        else:
            table = [r for r in table if r[0] != cid]
    return table


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_apply_account_changes_one_at_a_time(spark, data):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    expected = simulate_account_changes(_rows(spark, folder, "accounts"), _rows(spark, folder, "account_changes"))
    assert_same_rows(spark_rows(maintenance.apply_account_changes(spark, folder)), expected)


def test_resumable_apply_survives_stops(spark, folder, tmp_path):
    expected = spark_rows(maintenance.apply_account_changes(spark, folder))
    location = str(tmp_path / "users")
    first = maintenance.apply_account_changes_resumable(spark, folder, location, batches=5, stop_after=2)
    assert len(spark_rows(first)) > 0
    resumed = maintenance.apply_account_changes_resumable(spark, folder, location, batches=3, stop_after=1)
    resumed = maintenance.apply_account_changes_resumable(spark, folder, location, batches=4)
    assert_same_rows(spark_rows(resumed), expected)
    commits = len(maintenance.table(spark, location, "users", None).commits())
    again = maintenance.apply_account_changes_resumable(spark, folder, location)
    assert_same_rows(spark_rows(again), expected)
    assert len(maintenance.table(spark, location, "users", None).commits()) == commits


def simulate_root_changes(roots, changes):
    cols = ("root", "parent", "action", "object", "abstract", "definition")
    table = list(dict.fromkeys(tuple(r[c] for c in cols) for r in roots))
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["op"] not in VALID_OPS or (c["op"] != "delete" and c["parent"] is None):
            continue
        row = tuple(c[k] for k in cols)
        if c["op"] == "create":
            table.append(row)
        elif c["op"] == "update":
            table = [r for r in table if r[0] != c["root"]] + [row]
        else:
            table = [r for r in table if r[0] != c["root"]]
    return table


def test_apply_root_changes_one_at_a_time(spark, folder):
    expected = simulate_root_changes(_rows(spark, folder, "roots"), _rows(spark, folder, "root_changes"))
    assert_same_rows(spark_rows(maintenance.apply_root_changes(spark, folder)), expected)


# JSON ------------------------------------------------------------------------------------

USER_KEYS = ("id", "name", "password", "role")


def _one_value(text):
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63


def expected_user_lines(lines):
    records, reasons = [], []
    for r in lines:
        text = r["line"]
        key = (r["file_name"], r["line_no"])
        if text.strip(" \t\n\r") == "":
            reasons.append(key + (("blank",),))
            continue
        ok, doc = _one_value(text)
        if not ok or not isinstance(doc, dict):
            reasons.append(key + (("not_json",),))
            continue
        records.append(key + (doc.get("id") if _is_int(doc.get("id")) else None,)
                       + tuple(doc.get(k) if isinstance(doc.get(k), str) else None for k in USER_KEYS[1:]))
        why = set()
        if any(k not in doc for k in USER_KEYS):
            why.add("missing_key")
        if any(k not in USER_KEYS for k in doc):
            why.add("unknown_key")
        if ("id" in doc and not _is_int(doc["id"])) or any(
                k in doc and doc[k] is not None and not isinstance(doc[k], str) for k in USER_KEYS[1:]):
            why.add("wrong_type")
        if why:
            reasons.append(key + (tuple(sorted(why)),))
    return records, reasons


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_user_lines_match_python_json(spark, data):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    records, reasons = expected_user_lines(_rows(spark, folder, "account_lines"))
    assert_same_rows(spark_rows(imports.accounts_load_json_lines(spark, folder)), records)
    assert_same_rows(spark_rows(imports.account_lines_quality(spark, folder)), reasons)


def expected_documents(files, kind, fields, key):
    records, shapes = [], []
    for f in files:
        ok, doc = _one_value(f["body"])
        if ok and isinstance(doc, list):
            shape, recs = "array", [d for d in doc if isinstance(d, dict)]
        elif ok and isinstance(doc, dict):
            shape, recs = "object", [doc]
        else:
            shape, recs = "invalid", []
        lacking = sum(1 for d in recs if not isinstance(d.get(key[f["kind"]]), str))
        shapes.append((f["file_name"], f["kind"], shape, len(recs), lacking))
        if f["kind"] == kind:
            for d in recs:
                records.append((f["file_name"],) + tuple(d.get(c) if isinstance(d.get(c), str) else None
                                                         for c in fields))
    return records, shapes


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_lexicon_documents_match_python_json(spark, data):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    files = _rows(spark, folder, "lexicon_files")
    key = {"letters": "letter", "roots": "parent"}
    roots, shapes = expected_documents(files, "roots", maintenance.ROOT_COLUMNS, key)
    letters, _ = expected_documents(files, "letters", maintenance.LETTER_COLUMNS, key)
    assert_same_rows(spark_rows(imports.lexicon_files_quality(spark, folder)), shapes)
    assert_same_rows(spark_rows(imports.lexicon_import_roots(spark, folder)), roots)
    assert_same_rows(spark_rows(imports.lexicon_import_letters(spark, folder)), letters)
    stored = [tuple(r[c] for c in maintenance.LETTER_COLUMNS) for r in _rows(spark, folder, "letters")]
    assert_same_rows(spark_rows(maintenance.letters_insert(spark, folder)), stored + [r[1:] for r in letters])


def test_compacted_log_applies_like_the_whole_log(spark, folder):
    from shoresh.operators import keyed

    stored = read_table(spark, folder, "accounts").select(*maintenance.USER_COLUMNS)
    valid, _ = maintenance.valid_account_changes(read_table(spark, folder, "account_changes"))
    log = valid.select("seq", "op", *maintenance.USER_COLUMNS)
    compact = keyed.compact_changes(log, "id")
    assert compact.count() < log.count()

    def applied(changes):
        explicit, generated = keyed.split_new_ids(changes, stored)
        return keyed.apply_changes(stored, explicit, "id", maintenance.USER_COLUMNS, generated=generated)

    assert_same_rows(spark_rows(applied(compact)), spark_rows(applied(log)))
