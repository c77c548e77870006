"""Jobs that change the stored tables: one write per batch, through the versioned store.

Each job reads the current table, computes the whole new table lazily and writes it once
with ``JsonTable.replace``; the old version stays readable until the new one is committed, and a
job is refused if another one committed a version since it read the table.
``location`` names the table's folder (a fresh folder under the checkpoint folder when
omitted); rejected changes go to ``<location>_quarantine`` with their reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoresh.operators import keyed, quality
from shoresh.operators.access import list_users
from shoresh.schemas import LETTER_COLUMNS, LETTERS, ROOT_COLUMNS, ROOTS, USER_COLUMNS, USERS
from shoresh.session import checkpointed, scratch_path
from shoresh.sources.json_table import JsonTable, change_table
from shoresh.sources.raw_json import classify_user_lines, parse_letters, split_user_lines
from shoresh.sources.tables import read_table


def table(spark: SparkSession, location: str | None, name: str, schema: StructType) -> JsonTable:
    """The table stored at ``location``, or in a fresh scratch folder named after ``name``."""
    return JsonTable(spark, location or scratch_path(spark, name), schema)


def _quarantine(spark: SparkSession, store: JsonTable, rejected: DataFrame) -> None:
    JsonTable(spark, store.location + "_quarantine", rejected.schema).replace(rejected)


def _accounts(spark, folder):
    return read_table(spark, folder, "accounts").select(*USER_COLUMNS)


def _roots(spark, folder):
    return read_table(spark, folder, "roots").select(*ROOT_COLUMNS)


def _account_changes(spark, folder):
    return read_table(spark, folder, "account_changes")


def _root_changes(spark, folder):
    return read_table(spark, folder, "root_changes")


def valid_account_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split account changes into applicable ones and rejected ones with a reason."""
    checked = quality.with_reason(changes, quality.account_change_reason(changes))
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def valid_root_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split root changes into applicable ones and rejected ones with a reason."""
    checked = quality.with_reason(changes, quality.root_change_reason(changes))
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


# Users -----------------------------------------------------------------------------------

def change_users(spark: SparkSession, folder: str, location: str | None,
                 change: Callable[[DataFrame], DataFrame], meta: dict | None = None) -> DataFrame:
    """Store what ``change`` makes of the current users table."""
    return change_table(table(spark, location, "users", USERS), read_table(spark, folder, "accounts"), change, meta)


def change_roots(spark: SparkSession, folder: str, location: str | None,
                 change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store what ``change`` makes of the current roots table."""
    return change_table(table(spark, location, "roots", ROOTS), read_table(spark, folder, "roots"), change)


def with_new_users(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct ``stored`` users plus every complete create; id -1 takes the next ids by seq."""
    creates = (changes.where((F.col("op") == keyed.CREATE) & F.col("id").isNotNull() & F.col("name").isNotNull()
                             & F.col("password").isNotNull() & F.col("role").isNotNull())
               .select("seq", "op", *USER_COLUMNS))
    explicit, generated = keyed.split_new_ids(creates, stored)
    return (stored.distinct().unionByName(explicit.select(*USER_COLUMNS))
            .unionByName(generated.select(*USER_COLUMNS)))


def with_updated_users(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Each updated id replaced by its latest complete update, inserted when not stored."""
    updates = changes.where((F.col("op") == keyed.UPDATE) & F.col("id").isNotNull() & (F.col("id") != keyed.NEW_ID)
                            & F.col("name").isNotNull() & F.col("password").isNotNull() & F.col("role").isNotNull())
    return keyed.upsert(stored, keyed.latest_per_key(updates, "id", USER_COLUMNS), "id", USER_COLUMNS)


def without_deleted_users(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Every row of each deleted id removed; NULL ids and duplicates of other rows stay."""
    return keyed.delete_keys(stored, _deleted_ids(changes), "id")


def _deleted_ids(changes):
    return changes.where((F.col("op") == keyed.DELETE) & F.col("id").isNotNull()).select("id")


def users_insert(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Distinct stored users plus every complete create; id -1 takes the next ids by seq."""
    changes = _account_changes(spark, folder)
    return change_users(spark, folder, location, lambda stored: with_new_users(stored, changes))


def users_upsert(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Each updated id replaced by its latest complete update, inserted when not stored."""
    changes = _account_changes(spark, folder)
    return change_users(spark, folder, location, lambda stored: with_updated_users(stored, changes))


def users_delete(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Every row of each deleted user id removed; NULL ids and duplicates of other rows stay."""
    changes = _account_changes(spark, folder)
    return change_users(spark, folder, location, lambda stored: without_deleted_users(stored, changes))


def users_lifecycle(spark: SparkSession, folder: str, location: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Load, sign up, update and delete users in turn on one stored table, then list it without passwords.

    Each step starts from what the one before it stored, and its commit names the step. A run that
    stopped half-way leaves the last finished step readable, and the next run at the same
    ``location`` goes on after it; once all are done, a run only lists the table. ``stop_after``
    ends the run after that many steps in all, as an interruption would. Unparseable user lines go
    to ``<location>_quarantine``.
    """
    store = table(spark, location, "users", USERS)
    changes = _account_changes(spark, folder)

    def loaded(stored: DataFrame) -> DataFrame:
        lines = checkpointed(classify_user_lines(read_table(spark, folder, "account_lines")))
        records, rejected = split_user_lines(lines)
        _quarantine(spark, store, rejected)
        return stored.unionByName(records.select(*USER_COLUMNS))

    steps = [loaded, lambda stored: with_new_users(stored, changes), lambda stored: with_updated_users(stored, changes),
             lambda stored: without_deleted_users(stored, changes)]
    commit = store.latest()
    done = commit["meta"].get("lifecycle_step", 0) if commit else 0
    for number, step in enumerate(steps[:stop_after], 1):
        if number > done:
            change_users(spark, folder, store.location, step, {"lifecycle_step": number})
    return list_users(store.read())


def users_delete_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The ``id NOT IN keys`` delete, which also drops rows whose id is NULL."""
    return keyed.delete_not_in(_accounts(spark, folder), _deleted_ids(_account_changes(spark, folder)), "id")


def apply_account_changes(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The whole user change log applied in seq order, written in one write."""
    valid, rejected = valid_account_changes(_account_changes(spark, folder))
    store = table(spark, location, "users", USERS)
    _quarantine(spark, store, rejected)

    def applied(stored: DataFrame) -> DataFrame:
        explicit, generated = keyed.split_new_ids(valid.select("seq", "op", *USER_COLUMNS), stored)
        return keyed.apply_changes(stored, explicit, "id", USER_COLUMNS, generated=generated)

    return change_users(spark, folder, store.location, applied)


def apply_account_changes_resumable(spark: SparkSession, folder: str, location: str | None = None,
                                    batches: int = 4, stop_after: int | None = None) -> DataFrame:
    """Apply the user change log in committed batches of ascending seq.

    Each commit records the last applied seq and the first generated id. A restart with
    the same inputs resumes after the last committed seq, so every change applies once;
    generated ids come from the whole log and the original table, never from where a run
    stopped. After completion a rerun commits nothing. ``stop_after`` ends the run after
    that many commits, as an interruption would.
    """
    store = table(spark, location, "users", USERS)
    changes = _account_changes(spark, folder)
    valid, _ = valid_account_changes(changes)
    commit = store.latest()
    version = commit["version"] if commit else 0
    if commit is None or "first_id" not in commit["meta"]:
        stored = store.read(commit) if commit else _accounts(spark, folder)
        start_id = keyed.next_id_value(stored, valid)
        first = spark.range(1).select(start_id.alias("s")).first()["s"]
        last_seq, distinct_first, current = None, True, stored
    else:
        first, last_seq = commit["meta"]["first_id"], commit["meta"]["last_seq"]
        distinct_first, current = False, store.read(commit)
    columns = ["seq", "op", *USER_COLUMNS]
    explicit, generated = keyed.split_new_ids(valid.select(*columns), None, start=F.lit(first).cast("bigint"))
    # Numbered once per run: every batch below reads this checkpoint.
    prepared = checkpointed(explicit.unionByName(generated))
    pending = prepared if last_seq is None else prepared.where(F.col("seq") > F.lit(last_seq))
    fractions = [i / batches for i in range(1, batches)]
    bounds_row = pending.agg(F.max("seq").alias("top"),
                             F.percentile_approx("seq", fractions, 10000).alias("cuts")).first()
    if bounds_row["top"] is None:
        return store.replace(current.distinct(), expected_version=version) if distinct_first else current
    cuts = sorted({c for c in (bounds_row["cuts"] or []) if c < bounds_row["top"]}) + [bounds_row["top"]]
    low = last_seq
    for n, high in enumerate(cuts):
        batch = pending.where(F.col("seq") <= high)
        if low is not None:
            batch = batch.where(F.col("seq") > low)
        result = keyed.apply_changes(current, batch, "id", USER_COLUMNS, distinct_first=distinct_first)
        current = store.replace(result, meta={"last_seq": int(high), "first_id": int(first)},
                                expected_version=version)
        distinct_first, low, version = False, high, version + 1
        if stop_after is not None and n + 1 >= stop_after:
            break
    return current


def users_dedupe_rewrite(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Store the distinct full user rows; running it again changes nothing."""
    return change_users(spark, folder, location, lambda stored: stored.distinct())


def _rewrite(spark, folder, location, name, schema, columns):
    """Load the table into the store, then replace it with its own current contents."""
    store = table(spark, location, name, schema)
    if store.latest() is None:
        store.replace(read_table(spark, folder, name).select(*columns), expected_version=0)
    return change_table(store, store.read(), lambda stored: stored)


def users_table_rewrite(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Load the users table, replace it with its own contents as JSON lines, read it back."""
    return _rewrite(spark, folder, location, "accounts", USERS, USER_COLUMNS)


def roots_table_rewrite(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Load the roots table, replace it with its own contents as JSON lines, read it back."""
    return _rewrite(spark, folder, location, "roots", ROOTS, ROOT_COLUMNS)


def letters_table_rewrite(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Load the letters table, replace it with its own contents as JSON lines, read it back."""
    return _rewrite(spark, folder, location, "letters", LETTERS, LETTER_COLUMNS)


def account_changes_validation(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Every account change with the reason it cannot apply (NULL when it can)."""
    changes = _account_changes(spark, folder)
    checked = quality.with_reason(changes, quality.account_change_reason(changes))
    store = table(spark, location, "account_changes_quarantine", checked.schema)
    store.replace(checked.where(F.col("reason").isNotNull()))
    return checked.select("change_id", "reason")


def root_changes_validation(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Every root change with the reason it cannot apply (NULL when it can)."""
    changes = _root_changes(spark, folder)
    checked = quality.with_reason(changes, quality.root_change_reason(changes))
    store = table(spark, location, "root_changes_quarantine", checked.schema)
    store.replace(checked.where(F.col("reason").isNotNull()))
    return checked.select("change_id", "reason")


def accounts_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """User ids held by more than one row or by differing rows, NULL id included."""
    return quality.accounts_integrity(_accounts(spark, folder))


def roots_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per root key: repeats, versions, parents naming nothing, spelling outside the parent."""
    return quality.roots_integrity(_roots(spark, folder), read_table(spark, folder, "letters"))


# Lexicon ---------------------------------------------------------------------------------

def letters_insert(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """All stored letters rows followed by the records of the letters import files; keys unchecked."""
    new, _ = parse_letters(read_table(spark, folder, "lexicon_files"))
    return change_table(table(spark, location, "letters", LETTERS), read_table(spark, folder, "letters"),
                        lambda stored: stored.unionByName(new.select(*LETTER_COLUMNS)))


def roots_insert(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Every roots row plus every create; keys, parents and spelling are not checked."""
    new = _root_changes(spark, folder).where(F.col("op") == keyed.CREATE).select(*ROOT_COLUMNS)
    return change_roots(spark, folder, location, lambda stored: stored.unionByName(new))


def roots_upsert(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Each updated key replaced by its latest update, inserted when not stored."""
    updates = _root_changes(spark, folder).where(F.col("op") == keyed.UPDATE)
    latest = keyed.latest_per_key(updates, "root", ROOT_COLUMNS)
    return change_roots(spark, folder, location, lambda stored: keyed.upsert(stored, latest, "root", ROOT_COLUMNS))


def roots_delete(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Roots removed by key; their children stay and become orphans."""
    keys = _root_changes(spark, folder).where(F.col("op") == keyed.DELETE).select("root")
    return change_roots(spark, folder, location, lambda stored: keyed.delete_keys(stored, keys, "root"))


def apply_root_changes(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The whole root change log applied per key in seq order, written in one write."""
    valid, rejected = valid_root_changes(_root_changes(spark, folder))
    store = table(spark, location, "roots", ROOTS)
    _quarantine(spark, store, rejected)
    changes = valid.select("seq", "op", *ROOT_COLUMNS)
    return change_roots(spark, folder, store.location, lambda stored: keyed.apply_changes(stored, changes, "root", ROOT_COLUMNS))


# Oracle SQL (DuckDB dialect) stating what the jobs above return.
_COMPLETE = "name IS NOT NULL AND password IS NOT NULL AND role IS NOT NULL"

USERS_INSERT_SQL = f"""
WITH c AS (SELECT * FROM account_changes WHERE op = 'create' AND id IS NOT NULL AND {_COMPLETE}),
m AS (SELECT coalesce(max(id), 0) AS m
      FROM (SELECT id FROM accounts WHERE id IS NOT NULL UNION ALL SELECT id FROM c WHERE id <> -1) t)
SELECT DISTINCT id, name, password, role FROM accounts
UNION ALL
SELECT CASE WHEN id = -1 THEN (SELECT m FROM m) + row_number() OVER (PARTITION BY id = -1 ORDER BY seq)
            ELSE id END, name, password, role
FROM c
"""

USERS_UPSERT_SQL = f"""
WITH l AS (SELECT DISTINCT ON (id) id, name, password, role FROM account_changes
           WHERE op = 'update' AND id IS NOT NULL AND id <> -1 AND {_COMPLETE} ORDER BY id, seq DESC)
SELECT * FROM (SELECT DISTINCT id, name, password, role FROM accounts) a
WHERE a.id IS NULL OR a.id NOT IN (SELECT id FROM l)
UNION ALL SELECT id, name, password, role FROM l
"""

USERS_DELETE_SQL = """
SELECT a.id, a.name, a.password, a.role FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM account_changes c WHERE c.op = 'delete' AND c.id = a.id)
"""

USERS_DELETE_LEGACY_SQL = """
SELECT id, name, password, role FROM accounts
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM account_changes WHERE op = 'delete' AND id IS NOT NULL)
"""

_VALID_ACCOUNT_CHANGES = f"""
SELECT * FROM account_changes
WHERE op IN ('create', 'update', 'delete') AND id IS NOT NULL
  AND NOT (op IN ('create', 'update') AND NOT ({_COMPLETE}))
  AND NOT (op IN ('update', 'delete') AND id = -1)
"""

APPLY_ACCOUNT_CHANGES_SQL = f"""
WITH v AS ({_VALID_ACCOUNT_CHANGES}),
m AS (SELECT coalesce(max(id), 0) AS m
      FROM (SELECT id FROM accounts WHERE id IS NOT NULL UNION ALL SELECT id FROM v WHERE id <> -1) t),
g AS (SELECT seq, op, CASE WHEN op = 'create' AND id = -1
                           THEN (SELECT m FROM m)
                                + row_number() OVER (PARTITION BY op = 'create' AND id = -1 ORDER BY seq)
                           ELSE id END AS id, name, password, role FROM v),
last AS (SELECT DISTINCT ON (id) id, seq, op, name, password, role FROM g
         WHERE op IN ('update', 'delete') ORDER BY id, seq DESC)
SELECT a.* FROM (SELECT DISTINCT id, name, password, role FROM accounts) a
WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.id = a.id)
UNION ALL SELECT id, name, password, role FROM last WHERE op = 'update'
UNION ALL SELECT g.id, g.name, g.password, g.role FROM g LEFT JOIN last ON g.id = last.id
          WHERE g.op = 'create' AND (last.seq IS NULL OR g.seq > last.seq)
"""

APPLY_ROOT_CHANGES_SQL = """
WITH v AS (SELECT * FROM root_changes WHERE op IN ('create', 'update', 'delete')
           AND NOT (op IN ('create', 'update') AND parent IS NULL)),
last AS (SELECT DISTINCT ON (root) * FROM v WHERE op IN ('update', 'delete') ORDER BY root, seq DESC)
SELECT r.* FROM (SELECT DISTINCT root, parent, action, object, abstract, definition FROM roots) r
WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.root = r.root)
UNION ALL SELECT root, parent, action, object, abstract, definition FROM last WHERE op = 'update'
UNION ALL SELECT v.root, v.parent, v.action, v.object, v.abstract, v.definition
          FROM v LEFT JOIN last ON v.root = last.root
          WHERE v.op = 'create' AND (last.seq IS NULL OR v.seq > last.seq)
"""

ROOTS_INSERT_SQL = """
SELECT root, parent, action, object, abstract, definition FROM roots
UNION ALL
SELECT root, parent, action, object, abstract, definition FROM root_changes WHERE op = 'create'
"""

ROOTS_UPSERT_SQL = """
WITH l AS (SELECT DISTINCT ON (root) root, parent, action, object, abstract, definition
           FROM root_changes WHERE op = 'update' ORDER BY root, seq DESC)
SELECT * FROM (SELECT DISTINCT root, parent, action, object, abstract, definition FROM roots) r
WHERE r.root NOT IN (SELECT root FROM l)
UNION ALL SELECT * FROM l
"""

ROOTS_DELETE_SQL = """
SELECT r.root, r.parent, r.action, r.object, r.abstract, r.definition FROM roots r
WHERE NOT EXISTS (SELECT 1 FROM root_changes c WHERE c.op = 'delete' AND c.root = r.root)
"""

USERS_DEDUPE_REWRITE_SQL = "SELECT DISTINCT id, name, password, role FROM accounts"
USERS_TABLE_REWRITE_SQL = "SELECT id, name, password, role FROM accounts"
ROOTS_TABLE_REWRITE_SQL = "SELECT root, parent, action, object, abstract, definition FROM roots"
LETTERS_TABLE_REWRITE_SQL = "SELECT letter, glyph, name, meaning, rationale FROM letters"

ACCOUNT_CHANGES_VALIDATION_SQL = f"""
SELECT change_id,
       CASE WHEN op IS NULL OR op NOT IN ('create', 'update', 'delete') THEN 'bad_op'
            WHEN id IS NULL THEN 'no_id'
            WHEN op IN ('update', 'create') AND NOT ({_COMPLETE}) THEN 'missing_field'
            WHEN op IN ('delete', 'update') AND id = -1 THEN 'no_id' END AS reason
FROM account_changes
"""

ROOT_CHANGES_VALIDATION_SQL = """
SELECT change_id,
       CASE WHEN op IS NULL OR op NOT IN ('create', 'update', 'delete') THEN 'bad_op'
            WHEN op IN ('create', 'update') AND parent IS NULL THEN 'missing_parent' END AS reason
FROM root_changes
"""

ACCOUNTS_INTEGRITY_REPORT_SQL = """
SELECT id, sum(c)::BIGINT AS n_rows, count(*) AS n_versions, count(*) > 1 AS conflicting
FROM (SELECT id, name, password, role, count(*) AS c FROM accounts GROUP BY ALL) t
GROUP BY id HAVING sum(c) > 1
"""

ROOTS_INTEGRITY_REPORT_SQL = """
WITH v AS (SELECT root, sum(c)::BIGINT AS n_rows, count(*) AS n_versions
           FROM (SELECT root, parent, action, object, abstract, definition, count(*) AS c
                 FROM roots GROUP BY ALL) t GROUP BY root),
nodes AS (SELECT letter AS n FROM letters WHERE letter IS NOT NULL
          UNION SELECT root FROM roots WHERE root IS NOT NULL),
f AS (SELECT root,
             bool_or(parent IS NULL OR parent NOT IN (SELECT n FROM nodes)) AS missing_parent,
             bool_or(coalesce(NOT starts_with(root, parent), false)) AS outside_prefix
      FROM roots GROUP BY root)
SELECT v.root, v.n_rows, v.n_versions, f.missing_parent, f.outside_prefix FROM v JOIN f USING (root)
"""
