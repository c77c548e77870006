"""Running totals and as-of joins, with keys that are cut into buckets and keys that stay whole."""

import random
from datetime import datetime, timedelta

import pytest

from shoresh.operators import running
from shoresh.plans import history
from tests.helpers import assert_same_rows, spark_rows


@pytest.mark.parametrize("large", [0, 20, 100_000])
def test_as_of_joins_match_a_plain_search(spark, monkeypatch, large):
    """One key has most of the rows, and some of its hours hold no step."""
    monkeypatch.setattr(running, "LARGE_KEY", large)
    draw = random.Random(2)

    def row(n):
        return draw.choice(["a"] * 8 + ["b", "c", None]), datetime(2026, 1, 1) + timedelta(minutes=draw.randint(0, 900)), n

    steps, events = [row(n) for n in range(60)], [row(n) for n in range(200)] + [("none", datetime(2026, 1, 1), 200)]
    stepped = spark.createDataFrame(steps, "key string, ts timestamp_ntz, n long")
    asked = spark.createDataFrame(events, "key string, ts timestamp_ntz, event long")
    earlier = {e: [s for s in steps if s[0] == e[0] and e[0] is not None and s[1] <= e[1]] for e in events}
    sums = running.sum_as_of(asked, stepped, "key", "n")
    assert_same_rows([(r[2], r[3] or 0) for r in spark_rows(sums)], [(e[2], sum(s[2] for s in found)) for e, found in earlier.items()])
    latest = running.as_of(asked, stepped.selectExpr("key", "struct(ts, n) AS state"), "key", "state").select("event", "state.n")
    assert_same_rows(spark_rows(latest), [(e[2], max(found, key=lambda s: s[1:])[2] if found else None) for e, found in earlier.items()])


def test_pages_take_one_pass_of_windows(spark, small_folder):
    """Serving the page log sorts its requests once, and does not repeat the work on the lexicon's history."""
    plan = history.browse_log_as_of(spark, small_folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") <= 2
