"""Helpers for the corpus tests: small tables with null, empty, long, repeated and strange texts."""

from __future__ import annotations

import os

import pytest

# Made up for the tests: texts that are rare but legal.
ODD_TEXTS = [
    None, "", " ", "\n\n \t", "a", "two words", "two words", "x" * 5000, "the cat, the hat. " * 900,
    "line one\nline two\r\n  indented\ttab\x0bvt\x0cff end  ", "it's we'll THEY'RE '' 'S", "café naïve Été, déjà.",
    "你好 世界。 русский text", "a\xa0b  c d\x85e \x1c f\x1d,g", "emoji \U0001f600\U0001f468‍\U0001f469 mix",
    "x², 3½. nº5 a_b __init__ 12abc,34", "<|endoftext|> ends", "a ,b . c,,d..e", "\x00 nul \x7f",
]


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts in both orders, with a null id, a repeated id and clashing extra columns."""
    rows = [(i, t, "x", i) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", None, None), (3, "same id, other text", "x", 0), (5, "two words", "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string, start long").repartition(3)
