"""The whole pipeline on a few made-up documents: what each stage decides shows in the packed sequences."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoresh.llm.quality_rules import keep_good_documents


def prose(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    kept, passage = [prose(draw, 200) for _ in range(12)], prose(draw, 120)
    near = kept[3].split()
    near[50] = "changed"
    return {**dict(enumerate(kept)), 20: "too short", 21: None, 22: kept[2], 23: " ".join(near), 24: "same words again " * 40,
            30: f"{prose(draw, 60)} {passage} {prose(draw, 60)}", 31: f"{prose(draw, 60)} {passage} {prose(draw, 60)}",
            40: f"{prose(draw, 80)} ask someone@example.org or +49 30 1234567 {prose(draw, 80)}"}


def test_stages_in_turn(spark, texts, tmp_path):
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == {*range(12), 30, 31, 40}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    decoded = {r["doc_id"]: library.decode(list(r["ids"])[:-1]) for r in pieces}
    assert all(decoded[i].split() == library.decode(library.encode(texts[i]).ids).split() for i in range(12))
    passage = texts[30].split()[70:170]
    assert not any(" ".join(passage[:20]) in text for text in decoded.values())
    assert "example.org" not in decoded[40] and "1234567" not in decoded[40]


def test_columns_named_like_helpers_stay(spark, texts):
    names = ["statistics", "statistics_lines", "Statistics_Hashes", "statistics_twice", "statistics_windows_", "s"]
    docs = spark.createDataFrame([(i, t, *names) for i, t in texts.items()], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    kept = keep_good_documents(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert kept.columns == docs.columns
    assert all(tuple(r)[2:] == tuple(names) for r in kept.collect())
