"""Tokens of sections: what the whole text has, each token in the section that the rule names."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.llm.token_counts import PATTERN, _encoding, attribute, section_tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_rules_for_tokens_over_a_boundary():
    ends, boundaries = np.array([2, 7, 8, 12]), np.array([3, 4, 10, 12])
    assert attribute(ends, boundaries, "first").tolist() == [2, 0, 2, 0]
    assert attribute(ends, boundaries, "last").tolist() == [1, 0, 2, 1]
    assert attribute(ends, boundaries, "largest").tolist() == [1, 0, 3, 0]


def test_sections_add_up_to_the_whole(spark, documents):
    texts = ["One line.\n\n\n  Another, après l'été\nlast", "no break", "ends\n", "\n", "", None, "é\n" * 3000, "one\n two", "one\n two"]
    docs = documents(texts).withColumn("section", F.lit("x"))
    encoding, sizes = _encoding(RANKS)
    for rule in ("largest", "first", "last"):
        rows = section_tokens(docs, RANKS, rule=rule).orderBy("doc_id", "section").collect()
        for i, text in enumerate(texts):
            own, text = [r for r in rows if r.doc_id == i], text or ""
            assert "".join(text[r.start : r.end] for r in own) == text
            assert [text[r.start : r.end] for r in own] == (text.splitlines(keepends=True) or [""])
            assert sum(r.n_tokens for r in own) == len(encoding.encode_ordinary(text))
    assert section_tokens(documents([]), RANKS).count() == 0
    with pytest.raises(ValueError):
        section_tokens(docs, RANKS, rule="half")
    assert PATTERN and sizes.min() > 0
