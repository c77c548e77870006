"""Properties over generated tables: counts, idempotence, id numbering, round trips."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoresh.operators import hierarchy, keyed
from shoresh.schemas import ROOTS, USER_COLUMNS, USERS
from shoresh.sources.json_table import JsonTable
from tests.helpers import assert_same_rows, spark_rows

# Made-up keys from a small alphabet so that parents, duplicates and NULLs collide often.
keys = st.one_of(st.none(), st.text(alphabet="אבגן ךָ", min_size=0, max_size=3))
root_rows = st.lists(st.tuples(st.text(alphabet="אבגן", min_size=1, max_size=3), keys,
                               st.one_of(st.none(), st.text(max_size=4))), max_size=25)
user_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 9)), st.sampled_from(["a", "b", ""]),
                               st.one_of(st.none(), st.sampled_from(["p", "q"])), st.sampled_from(["admin", "x"])),
                     max_size=20)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _roots(spark, rows):
    return spark.createDataFrame([(r, p, a, None, None, None) for r, p, a in rows], ROOTS)


@SETTINGS
@given(rows=root_rows)
def test_counts_sum_to_rows_and_keep_row_count(spark, rows):
    roots = _roots(spark, rows)
    counts = hierarchy.child_counts(roots).agg(F.sum("root_count")).first()[0] or 0
    assert counts == len(rows)
    assert hierarchy.list_roots(roots).count() == len(rows)


@SETTINGS
@given(rows=user_rows, keys_=st.lists(st.integers(1, 9), max_size=4))
def test_delete_and_upsert_are_idempotent(spark, rows, keys_):
    users = spark.createDataFrame(rows, USERS)
    doomed = spark.createDataFrame([(k,) for k in keys_], "id long")
    once = keyed.delete_keys(users, doomed, "id")
    assert_same_rows(spark_rows(keyed.delete_keys(once, doomed, "id")), spark_rows(once))
    new = spark.createDataFrame([(k, "n", "p", "x") for k in sorted(set(keys_))], USERS)
    up = keyed.upsert(users, new, "id", USER_COLUMNS)
    assert_same_rows(spark_rows(keyed.upsert(up, new, "id", USER_COLUMNS)), spark_rows(up))


@SETTINGS
@given(seqs=st.sets(st.integers(-10**9, 10**9), max_size=60), start=st.integers(1, 10**6),
       buckets=st.integers(1, 9), parts=st.integers(1, 7))
def test_ids_are_contiguous_whatever_the_partitioning(spark, seqs, start, buckets, parts):
    rows = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(parts)
    out = keyed.number_rows(rows, "seq", F.lit(start).cast("bigint"), buckets=buckets).collect()
    assert sorted((r["seq"], r["id"]) for r in out) == list(zip(sorted(seqs), range(start, start + len(seqs))))


@SETTINGS
@given(rows=user_rows)
def test_save_then_load_returns_the_rows(spark, tmp_path_factory, rows):
    table = JsonTable(spark, str(tmp_path_factory.mktemp("t")), USERS)
    assert_same_rows(spark_rows(table.replace(spark.createDataFrame(rows, USERS))), [tuple(r) for r in rows])
