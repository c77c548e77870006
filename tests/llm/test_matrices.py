"""Packed matrices give every document back, token by token."""

import os

import numpy as np
from tokenizers import Tokenizer

from shoresh.llm.packed_matrices import RoomTree, packed_matrices


def test_every_document_comes_back(spark):
    texts = [None, "", "a few words", "long text " * 3000, "a few words", *["some more " * n for n in range(1, 200, 7)]]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found: dict[int, dict[int, np.ndarray]] = {}
    for row in packed_matrices(docs, path).collect():
        ids, positions = np.frombuffer(row["ids"], "<u4"), np.frombuffer(row["positions"], "<u4")
        assert len(ids) == len(positions) == 2048
        for doc, start, a, b in zip(row["doc_ids"], row["starts"], row["bounds"], row["bounds"][1:]):
            found.setdefault(doc, {})[start] = ids[a:b]
            assert (positions[a:b] == np.arange(b - a)).all()
    library = Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        pieces = np.concatenate([found[doc][start] for start in sorted(found[doc])])
        assert pieces.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    assert packed_matrices(docs.limit(0), path).count() == 0


def test_least_room():
    tree = RoomTree(10)
    assert tree.least(0) is None
    for room in (3, 7, 10):
        tree.change(room, 1)
    assert [tree.least(n) for n in (0, 3, 4, 8, 10)] == [3, 3, 7, 10, 10]
    tree.change(10, -1)
    assert tree.least(8) is None
