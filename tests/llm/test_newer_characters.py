"""Characters that Python's Unicode tables lack are encoded as the tokenizer library does."""

import os
import unicodedata

from tokenizers import Tokenizer

from shoresh.llm.bpe import Merges
from shoresh.llm.token_counts import count_texts, encode_texts


def test_all_characters():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, merges = Tokenizer.from_file(path), Merges(path)
    texts = [f"a{chr(c)}B {chr(c)}<|endoftext|>'s{chr(c)} x" for c in range(0x80, 0x32000) if not 0xD800 <= c < 0xE000
             and (c % 7 == 0 or unicodedata.category(chr(c)) == "Cn" and c < 0x20000)]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encode_texts(merges, texts)] == expected
    assert count_texts(merges, texts).tolist() == [len(ids) for ids in expected]
