"""Backoff scores against a direct computation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoresh.llm import backoff_scores
from shoresh.llm.backoff_scores import score_documents
from shoresh.llm.tables import stored


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_scores_leave_the_document_itself_out(spark, longest):
    texts = ["a b a b c", "a b c d", "a b", "x y z", "one", "", None, "a b", "d a b c d e", "z a b c"]
    words = [(t or "").split() for t in texts]
    total = sum(map(len, words))
    expected = {}
    for i, mine in enumerate(words):
        seen = Counter(tuple(w[at:at + n]) for j, w in enumerate(words) if j != i for n in range(1, longest + 1) for at in range(len(w) - n + 1))

        def log_score(gram):
            if len(gram) == 1:
                return math.log(max(seen[gram], 0.5) / total)
            return math.log(seen[gram] / seen[gram[:-1]]) if seen[gram] else math.log(0.4) + log_score(gram[1:])

        logs = [log_score(tuple(mine[max(0, at - longest + 1):at + 1])) for at in range(1, len(mine))]
        expected[i] = (len(mine), sum(seen[p] > 0 for p in zip(mine, mine[1:])), sum(logs) / len(logs) if logs else None)
    found = score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), longest).collect()
    assert len(found) == len(texts)
    for row in found:
        n, pairs, mean = expected[row["doc_id"]]
        assert (row["n_words"], row["n_seen_pairs"]) == (n, pairs)
        assert row["mean_log_score"] == (None if mean is None else pytest.approx(mean))


def test_scores_of_odd_tables(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, None)]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_seen_pairs"]) for r in found) == [(0, 2, 1), (1, 2, 1), (1, 2, 1), (2, 0, 0)]


def test_large_collections_are_counted_in_passes(spark, monkeypatch):
    # Made-up texts of a few words, so that many word triples occur in several documents.
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choice("abcd") for _ in range(draw.randint(0, 30)))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    whole = {r["doc_id"]: r for r in score_documents(docs).collect()}
    tables = []

    def kept(frame, name, **options):
        tables.append((name, stored(frame, name, **options)))
        return tables[-1][1]

    monkeypatch.setattr(backoff_scores, "stored", kept)
    monkeypatch.setattr(backoff_scores, "SLICE", 200)
    monkeypatch.setattr(backoff_scores, "PART", 100)
    found = {r["doc_id"]: r for r in score_documents(docs).collect()}
    assert found.keys() == whole.keys()
    for i, row in found.items():
        assert row[:3] == whole[i][:3] and row["mean_log_score"] == (None if whole[i][3] is None else pytest.approx(whole[i][3]))
    assert [name for name, _ in tables] == ["slices"] + ["totals"] * backoff_scores.PASSES
    files = tables[0][1].groupBy(F.input_file_name()).count().collect()
    assert len(files) > 2 and {r["count"] for r in files} == {1}
