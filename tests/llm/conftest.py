"""Rows that the corpus tests build, odd ones included. All texts and credentials are made up for the tests."""

from __future__ import annotations

import random

import pytest


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


ODD = ["", None, " ", "\n\n", "a", "x" * 5000, "  two  spaces ", "naïve 漢字 😀 <|endoftext|> </s>", "Tab\tand\r\nline"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every column, empty and long texts, repeated rows and columns whose names the operators use themselves."""
    rows = [(i, t, "s", i, "w") for i, t in enumerate([*ODD, prose(40_000, 1), prose(300, 2), prose(300, 2)])]
    rows += [rows[-1], (None, "no id", None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, part int, words string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
