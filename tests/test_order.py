"""Sorted jobs return rows in the promised order (row order is not checked elsewhere)."""

import pytest

from shoresh.plans import accounts, lexicon
from tests.helpers import duck_rows, spark_rows

_COUNTS = "(SELECT parent AS _p, count(*) AS n FROM roots GROUP BY parent)"

CASES = [
    ("letters by name desc", lambda s, f: lexicon.letters_list(s, f, "name", "dsc"), [2, 0],
     "SELECT name, letter FROM letters ORDER BY name DESC NULLS LAST, letter ASC NULLS FIRST"),
    ("letters by count", lambda s, f: lexicon.letters_list(s, f, "root count", "ASC"), [5, 0],
     f"SELECT coalesce(c.n, 0), l.letter FROM letters l LEFT JOIN {_COUNTS} c ON l.letter = c._p "
     "ORDER BY 1 ASC, 2 ASC NULLS FIRST"),
    ("roots by definition", lambda s, f: lexicon.roots_list(s, f, "definition", "DESC"), [5, 0],
     "SELECT definition, root FROM roots ORDER BY definition DESC NULLS LAST, root ASC"),
    ("prefix by count", lambda s, f: lexicon.roots_by_prefix(s, f, "א", "root_count", "desc"), [6, 0],
     f"SELECT coalesce(c.n, 0), r.root FROM roots r LEFT JOIN {_COUNTS} c ON r.root = c._p "
     "WHERE starts_with(r.root, 'א') ORDER BY 1 DESC, 2 ASC"),
    ("users", accounts.users_list, [0, 1, 2],
     "SELECT id, name, role FROM (SELECT DISTINCT * FROM accounts) "
     "ORDER BY id ASC NULLS FIRST, name ASC NULLS FIRST, role ASC NULLS FIRST"),
    ("distinct roots", lexicon.roots_distinct, [0, 1, 2, 3, 4, 5],
     "SELECT DISTINCT * FROM roots ORDER BY root, parent NULLS FIRST, action NULLS FIRST, "
     "object NULLS FIRST, abstract NULLS FIRST, definition NULLS FIRST"),
]


@pytest.mark.parametrize("label,job,keys,sql", CASES, ids=[c[0] for c in CASES])
def test_order(spark, folder, duck, label, job, keys, sql):
    got = [tuple(row[i] for i in keys) for row in spark_rows(job(spark, folder))]
    assert got == duck_rows(duck, sql)


def test_top_k_is_the_head_of_the_full_order(spark, folder):
    top = spark_rows(lexicon.roots_sorted_top(spark, folder, "parent", "DESC", k=50))
    full = spark_rows(lexicon.roots_list(spark, folder, "parent", "DESC"))
    assert [r[0] for r in top] == list(range(1, 51))
    assert [r[1:3] for r in top] == [r[0:2] for r in full[:50]]
