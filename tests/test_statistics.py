"""Estimates checked against exact answers computed in DuckDB, within the promised error."""

from shoresh.plans import statistics


def test_distinct_readers_within_five_percent(spark, folder, duck):
    exact = dict((i, (r, n)) for i, r, n in duck.sql("""
        SELECT substr(target, 1, 1), count(DISTINCT username), count(*) FROM browse_requests
        WHERE route IN ('roots_view', 'letter_read') AND username IS NOT NULL
          AND target IS NOT NULL AND target <> '' GROUP BY 1""").fetchall())
    got = {r["initial"]: (r["n_readers"], r["n_requests"]) for r in
           statistics.approx_distinct_readers_per_letter(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, (readers, n) in exact.items():
        assert got[k][1] == n
        assert abs(got[k][0] - readers) <= 0.05 * readers


def test_heavy_targets(spark, folder, duck):
    total = duck.sql("SELECT count(*) FROM browse_requests").fetchall()[0][0]
    counts = dict(duck.sql("SELECT target, count(*) FROM browse_requests WHERE target IS NOT NULL "
                           "GROUP BY 1").fetchall())
    got = {r["target"]: r["n_requests"] for r in statistics.approx_heavy_targets(spark, folder).collect()}
    assert {t for t, n in counts.items() if n >= 0.01 * total} <= got.keys()
    assert all(counts[t] >= 0.009 * total and abs(n - counts[t]) <= 0.001 * total for t, n in got.items())


def test_child_count_quantiles_are_population_values(spark, folder, duck):
    values = sorted(v for (v,) in duck.sql("""
        SELECT coalesce(c.n, 0) FROM roots r
        LEFT JOIN (SELECT parent, count(*) AS n FROM roots GROUP BY parent) c ON r.root = c.parent""").fetchall())
    n = len(values)
    rows = statistics.approx_child_count_quantiles(spark, folder).collect()
    assert sorted(r["q"] for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        assert r["n_rows"] == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n


def test_distinct_names_per_day(spark, folder, duck):
    exact = {d: (names, attempts) for d, names, attempts in duck.sql("""
        SELECT CAST(ts AS DATE), count(DISTINCT username), count(DISTINCT attempt_id)
        FROM login_attempts GROUP BY 1""").fetchall()}
    got = {r["day"]: (r["n_names"], r["n_attempts"]) for r in
           statistics.approx_distinct_names_tried(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for day, (names, attempts) in exact.items():
        assert got[day][1] == attempts
        assert abs(got[day][0] - names) <= 0.05 * max(names, 1)
