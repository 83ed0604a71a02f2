"""Small made-up documents with odd rows: nulls, empty texts, repeated rows and ids."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, row string, key string, node string, stats string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    long = prose(1, 300)
    edited = long.split()
    edited[150] = "changed"
    passage = prose(2, 120)
    return [
        (1, long), (2, long), (3, " ".join(edited)), (4, prose(3, 200)), (4, prose(3, 200)), (5, None), (6, ""), (7, " \n\t "),
        (None, prose(4, 90)), (8, prose(5, 80) + passage + prose(6, 70)), (9, prose(7, 60) + passage), (10, "one two"), (11, "ONE two"),
        (12, "ça va 😀 " * 200), (13, prose(8, 40) + "\n" + prose(9, 12) + "\n" + prose(10, 60)), (14, prose(9, 12) + "\n" + prose(11, 70)), (14, "other text"),
    ]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with further columns, some of which have names that the operators use inside."""
    rows = [(i, t, "en", None if n % 5 == 0 else f"s{n % 3}", len(t or ""), 7, "r", "k", "n", "x") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
