"""Made-up documents with odd rows for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, removed_lines string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghilmnorstu") for _ in range(pick.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """Invented texts: copies, near copies, a shared passage, and null, empty, very long and repeated rows."""
    base, passage = prose(1, 200), prose(2, 60)
    near = base.split()
    near[50:52] = ["changed", "here"]
    texts = [base, base, " ".join(near), prose(3, 100) + "\n" + passage, prose(4, 90) + "\n" + passage + "\nlast line",
             None, "", "  \n ", "short", "short", prose(5, 30_000), "123 456", prose(6, 5)]
    rows = [(i, t, "en", "made up", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, prose(7, 20), None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
