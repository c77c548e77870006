"""Every operator against a plain version of the same job, on small made-up tables with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoresh.llm import (components, genetic_packing, lexicon_codec, ngram_join, personal_data, quality_rules, repeated_text,
                         token_counts, vector_search)
from shoresh.llm.span_tagger import SpanTagger

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, extra int, Key string"


def made_up_texts() -> list[tuple]:
    """Random prose with copies, near copies, shared passages, repeats, nulls and special strings."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return draw.choices(words, k=n)

    base, passage = prose(300), " ".join(prose(120))
    texts = [None, "", " \n ", "one", "two words", "Zwölf <|endoftext|> x", " ".join(prose(40)) + "\r\n\t end  ", "a" * 3000, "For " * 900]
    for _ in range(12):
        near = list(base)
        for at in draw.sample(range(300), draw.randint(0, 12)):
            near[at] = "changed"
        texts.append(" ".join(near))
    texts += [" ".join(prose(60)) + " " + passage + " " + " ".join(prose(60)) for _ in range(5)]
    texts += [" ".join(prose(draw.randint(5, 3000))) for _ in range(20)]
    rows = [(i, t, i, None) for i, t in enumerate(texts)]
    return [*rows, rows[-1], rows[12], (None, texts[-2], 0, "x")]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def results(frame) -> Counter:
    return Counter(tuple(r) for r in frame.collect())


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 8))
    vectors[50:90] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [None] + [1.0] * 7), (480, []), (None, [1.0] * 8)]
    found = vector_search.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), k=20, every=20).collect()
    vectors = vectors.astype(np.float32).astype(np.float64)
    expected = []
    for q in range(0, 300, 20):
        near = sorted((-float((vectors[q] * v).sum()), i) for i, v in enumerate(vectors) if i != q)[:20]
        expected += [(q, rank, i) for rank, (_, i) in enumerate(near, 1)]
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == expected


def test_near_copies(docs, rows, empty):
    sets = []
    for _, text, *_ in rows:
        words = [w.lower() if w.isascii() else "".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [r[0] for r in rows]
    smallest = {g: min(i for i, h in zip(ids, group) if h == g and i is not None) for g in set(group)}
    expected = Counter((i, len(s), smallest[g]) for i, s, g in zip(ids, sets, group))
    assert results(ngram_join.similar_groups(docs)) == expected
    assert ngram_join.similar_groups(empty).count() == 0
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(smallest.values()))


def test_other_texts_under_one_id_stay(spark):
    draw = random.Random(8)
    a, b, c, d = (" ".join("".join(draw.choices("abcdef", k=5)) for _ in range(100)) for _ in range(4))
    rows = [(0, a + " end"), (1, a), (1, b), (2, c), (2, c), (2, d), (2, d + " end"), (3, None), (3, ""), (None, a)]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = Counter((r["doc_id"], r["text"] and r["text"].removesuffix(" end")) for r in kept)
    assert found == Counter([(0, a), (1, b), (2, c), (2, d), (3, None), (3, ""), (None, a)])


def test_equal_sets_choose_alike():
    draw = np.random.default_rng(7)
    sketch = np.zeros(ngram_join.COUNTERS, np.uint32)
    sketch[:1000] = draw.integers(10, 10**6, 1000)
    rare, common = np.arange(5000, 5017, dtype=np.uint64), np.arange(1000, dtype=np.uint64)
    alone = ngram_join.prefixes(rare, np.array([17]), sketch)[2][0]
    after = {ngram_join.prefixes(np.concatenate([common[:n], rare]), np.array([n, 17]), sketch)[2][1] for n in range(1, 1000, 7)}
    assert after == {alone}


def test_documents_come_out_once(docs, monkeypatch):
    expected, similar = results(ngram_join.similar_groups(docs)), ngram_join.similar

    def with_second_nodes(pairs, sets):
        links = similar(pairs, sets)
        return links.unionByName(links.selectExpr("a ^ 1 AS a", "b"))

    monkeypatch.setattr(ngram_join, "similar", with_second_nodes)
    assert results(ngram_join.similar_groups(docs)) == expected


def test_components(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (70, 70)], "a long, b long")
    expected = {i: 0 for i in range(41)} | {80: 80, 90: 80, 70: 70}
    assert {r["node"]: r["component"] for r in components.connected_components(chain).collect()} == expected


def test_repeated_passages(docs, rows, empty):
    contents = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(b[i:i + 400] for _, b in contents for i in range(len(b) - 399))
    expected = Counter()
    for doc, b in contents:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                gone[i:i + 400] = True
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        expected[(doc, len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())] += 1
    assert results(repeated_text.digest_kept(docs)) == expected
    assert repeated_text.digest_kept(empty).count() == 0
    assert repeated_text.without_repeats(docs).columns == docs.columns


def test_passages_in_many_documents_are_split(spark, monkeypatch):
    # Made-up prose around one passage that all documents share, and around another with a few variants.
    draw = random.Random(6)

    def prose(n: int) -> str:
        return "".join(draw.choices("abcdefg ", k=n))

    shared, parts = prose(900), [prose(300) for _ in range(3)]
    texts = [prose(500) + shared + prose(500) + parts[0] + draw.choice(parts[1:]) + prose(draw.randint(0, 90)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[0], shared * 2])], "doc_id long, text string").repartition(3)
    expected, sizes, sort = results(repeated_text.digest_kept(docs)), [], repeated_text.count_strings
    monkeypatch.setattr(repeated_text, "SEGMENTS", 16)
    monkeypatch.setattr(repeated_text, "count_strings", lambda segments, strings: sizes.append(segments.count()) or sort(segments, strings))
    assert results(repeated_text.digest_kept(docs)) == expected
    assert sizes and sizes[0] > 60


def test_short_repeated_passages_are_cut_by_words(spark):
    # Made-up words of up to three letters, so that 51 of them have far less than 400 bytes.
    draw = random.Random(5)

    def prose(n: int) -> list[str]:
        return ["".join(draw.choices("abcdefghij", k=draw.randint(1, 3))) for _ in range(n)]

    passages = [prose(51), prose(50), prose(90)]
    texts = [prose(30) + p + prose(30) for p in passages for _ in range(3)] + [prose(200), [], prose(3) + ["x" * 500], prose(9) + ["x" * 500]]
    seen = Counter(tuple(t[i:i + 51]) for t in texts for i in range(len(t) - 50))
    expected = {}
    for n, t in enumerate(texts):
        gone = {i + k for i in range(len(t) - 50) if seen[tuple(t[i:i + 51])] > 1 for k in range(51)}
        expected[n] = [w for i, w in enumerate(t) if i not in gone and len(w) < 400]
    assert [len(expected[n]) for n in (0, 3, 6)] == [60, 110, 60]
    docs = spark.createDataFrame([(n, (" \n" if n % 2 else " ").join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    found = corpus_pipeline.repeated_passages(spark, docs, "").collect()
    assert {r["doc_id"]: r["text"].split() for r in found} == expected


def test_token_counts(docs, rows, empty):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    counts = [len(library.encode(r[1] or "", add_special_tokens=False).ids) for r in rows]
    expected = Counter((r[0], len((r[1] or "").encode()), n, n > 2048) for r, n in zip(rows, counts))
    assert results(token_counts.count_tokens(docs, vocabulary("word_bpe_49k.json"))) == expected
    assert token_counts.count_tokens(empty, vocabulary("word_bpe_49k.json")).count() == 0


def test_codec_round_trip(docs, rows, empty):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    expected = Counter((r[0], tuple(library.encode(r[1] or "", add_special_tokens=False).ids), r[1] or "") for r in rows)
    found = lexicon_codec.encode_documents(docs, vocabulary("byte_bpe_50k.json")).collect()
    assert Counter((r["doc_id"], tuple(r["ids"]), r["text"]) for r in found) == expected
    assert lexicon_codec.encode_documents(empty, vocabulary("byte_bpe_50k.json")).count() == 0


def test_transducer_shares_suffixes():
    words = sorted(w.encode() for w in ["walking", "talking", "walk", "talk", "wing"])
    edges = lexicon_codec.build_transducer(words)
    assert len(edges) < len(set(w[:i] for w in words for i in range(1, len(w) + 1)))


def test_packing(docs, rows, empty):
    packed = genetic_packing.pack_documents(docs, vocabulary("word_bpe_49k.json")).toPandas()
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    total = sum(len(library.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows)
    assert packed["length"].sum() == total
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["length"].sum() <= 2048
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
    assert packed["sequence_id"].nunique() <= -(-total // 2048) + 1
    assert genetic_packing.pack_documents(empty, vocabulary("word_bpe_49k.json")).count() == 0


def test_packed_pieces_hold_their_tokens(spark, docs, rows, tmp_path):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    expected = Counter()
    for doc, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc, at // 2048, at, tuple(ids[at:at + 2048])) for at in range(0, len(ids), 2048))
    packed = genetic_packing.pack_documents(docs, vocabulary("word_bpe_49k.json")).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], tuple(r["ids"])) for r in packed) == expected
    assert all(r["length"] == len(r["ids"]) for r in packed)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digests = genetic_packing.packed_documents(spark, str(tmp_path), os.environ["TOKENIZER_DIR"])
    assert digests.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert Counter((r["doc_id"], r["piece"], r["ids_crc32"]) for r in digests.collect()) == Counter(
        {(doc, piece, zlib.crc32(np.array(ids, "<u4").tobytes())): n for (doc, piece, _, ids), n in expected.items()})


def test_quality_statistics_and_rules(spark, docs, rows, empty):
    expected = Counter()
    for doc, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        expected[(doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                  len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))] += 1
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    judged = quality_rules.judge_documents(docs, labels)
    assert results(judged.drop("kept")) == expected
    assert quality_rules.judge_documents(empty, labels).count() == 0
    assert judged.where("kept = base_failed").count() == 0


def test_rules_find_bad_documents():
    draw = random.Random(2)
    data = [({"a": draw.random() + 2 * bad, "b": draw.random()}, bad) for bad in [True, False] * 150]
    rules = quality_rules.learn_rules(data, ["a", "b"])
    assert rules and all(any(all(c.holds(row) for c in rule) for rule in rules) == bad for row, bad in data)
    assert quality_rules.learn_rules([({"a": 1.0}, False)] * 20, ["a"]) == []


def test_base_spans():
    # Made-up personal data.
    text = "é ann.x@mail.example.org, 10.0.0.255 300.1.1.1, 4111 1111 1111 1111 +1 (212) 555-0100 a@b @c.de"
    found = [(personal_data.KINDS[k], text[s:e]) for s, e, k in personal_data.base_spans(text)]
    assert found == [("email", "ann.x@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]


def test_tagger_learns_held_out_spans():
    # Made up: numbers of ten digits are the spans, shorter ones are not.
    draw = random.Random(4)
    codes, tags = [], []
    for _ in range(400):
        digits, at = draw.choice([4, 10]), draw.randint(2, 40)
        text = "".join(draw.choices("abc de", k=at)) + " " + "".join(draw.choices("0123456789", k=digits)) + " " + "x" * 60
        tag = np.zeros(personal_data.WINDOW, np.int64)
        if digits == 10:
            tag[at + 1:at + 11] = 2
            tag[at + 1] = 1
        codes.append(personal_data.cut(text, 0))
        tags.append(tag)
    codes, tags = np.stack(codes), np.stack(tags)
    tagger = SpanTagger(3).fit(codes[:300], tags[:300])
    assert (tagger.tag(codes[300:]) == tags[300:]).all(axis=1).mean() > 0.9


def test_redaction_keeps_the_rest(spark, empty):
    # Made-up personal data.
    docs = spark.createDataFrame([(1, "write to ann@mail.example.org now"), (2, None), (3, "plain")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(docs).collect()} == {1: "write to [EMAIL] now", 2: None, 3: "plain"}
    assert personal_data.find_personal_data(empty).count() == 0
