"""Importance resampling against a direct computation from whole texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from shoresh.llm.importance_sampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
SCHEMA = "doc_id long, text string, line int, weight string, Row int"


def sampled(docs: list[tuple], target: list, longest: int, percent: int = 10) -> Counter:
    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[at:at + n]) for n in range(1, longest + 1) for at in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    found = [(doc_id, *features(text)) for doc_id, text in docs]
    s, t = (Counter(b for buckets in lists for b in buckets)
            for lists in ([f[2] for f in found], [features(text)[1] for text in target]))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = []
    for doc_id, words, buckets in found:
        weight, score = sum(gain[b] for b in buckets), None
        if doc_id is not None:
            h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(buckets), weight, score, None, words])
    eligible = sorted((r for r in rows if r[0] is not None and r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[:percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeÉé9", k=draw.randint(1, 5))) for _ in range(300)]
    lines = [" ".join(draw.choices(words, k=draw.randint(0, 12))) for _ in range(60)]
    docs = ["\n".join(draw.choices(lines, k=draw.randint(1, 30))) for _ in range(200)]
    return [*docs, docs[0], None, "", "\n\n", " . ", "One-Two,three\r\nfour\tFIVE", "long " * 40_000], draw.choices(words, k=500)


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_draw(spark, texts, longest):
    docs = list(enumerate(texts[0])) + [(None, texts[0][3])]
    target = [" ".join(texts[1]), None, "", "one two"]
    frame = spark.createDataFrame([(i, t, 1, "x", None) for i, t in docs], SCHEMA).repartition(3)
    wanted = spark.createDataFrame([(t, 5) for t in target], "text string, doc_id int")
    found = resample(frame, wanted, longest=longest)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == sampled(docs, target, longest)


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts[0])), "doc_id long, text string")
    nothing = docs.limit(0)
    assert resample(nothing, docs).count() == 0
    assert Counter(map(tuple, resample(docs, nothing, percent=50).collect())) == sampled(list(enumerate(texts[0])), [], 1, 50)
