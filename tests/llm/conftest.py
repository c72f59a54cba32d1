"""Small tables for the corpus operators; all texts and credentials in these tests are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, row string, block string"


@pytest.fixture(scope="session")
def corpus():
    """Texts with copies, near copies, shared passages, odd white space, empty, null and long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choice(["ka", "lo", "mi", "tes", "ur", "ném", "vo"]) for _ in range(rng.randint(1, 4))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(60)
    texts = [prose(rng.randint(3, 160)) for _ in range(40)]
    texts += [texts[0], texts[0] + " \n", texts[1].replace(" ", "\n"), texts[2] + " once more", f"{prose(30)} {passage} {prose(20)}",
              f"{prose(10)}\n{passage}\n{passage}", passage, "", "   ", "a", "x" * 450, prose(9000), None]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus as a table whose other columns have names that the operators use inside."""
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", None, "c", "r", "b") for i, t in corpus]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd(spark):
    """Null ids, texts and sources, and rows that repeat."""
    rows = [(1, "one two three four five six", None, None, None, "c", "r", "b")] * 2 + [
        (None, "seven eight nine ten eleven", None, "s", None, None, None, None), (None, None, None, None, None, None, None, None), (2, None, None, "s", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
