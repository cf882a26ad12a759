"""Odd input: very long white space, and columns that bear the names operators use inside.  All texts are made up."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tillroll.llm import near_duplicates, token_counts


def test_long_white_space_has_the_plain_encoders_tokens(documents):
    encoding, spaces, _ = token_counts._encoding(token_counts.read_ranks())
    for text in (" " * 12_000, "a" + " " * 12_000, "a" + " \n　" * 5_000 + "b", " " * 11_000 + "\tword" + "\n" * 10_001, "x" + " " * 9_999 + "y"):
        assert token_counts.encoded(text, encoding, spaces).tolist() == encoding.encode(text)
    lengthy = documents([(1, "one" + " " * 1_500_000 + "two")])
    row = token_counts.section_tokens(lengthy, token_counts.read_ranks()).first()
    known = encoding.decode(token_counts.encoded("one" + " " * 1_500_000 + "two", encoding, spaces).tolist())
    assert row["length"] == len(known) == 1_500_006 and row["tokens"] == row["doc_tokens"] > 1000


CLASHING = ["later", "repeated", "row", "doc", "text_digest", "removed_words", "score", "class", "first", "content", "n_hit", "Later"]


# Texts that share a passage are alike, but not similar.
