"""Small document tables, made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, id string, words int, row string"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdfglmnr") + rng.choice("aeiou") for _ in range(rng.randint(1, 3))) for _ in range(words))


ODD_TEXTS = [None, "", " \n\t ", "one", "?!", "two words", sentence(1, 40), sentence(1, 40), "a   b\n\n" + sentence(2, 30), sentence(3, 6000)]


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of (doc_id, text) rows with extra columns whose names the operators use themselves."""

    def make(texts, first=0):
        rows = [(first + i, text, "en" if i % 3 else None, None, i, "x") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make
