"""Made-up documents: copies, near copies, odd rows and clashing columns."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, id long, block string, score double"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(400)]
    found: dict[int, str | None] = {}
    for i in range(120):
        found[i] = " ".join(pick.choices(words, k=pick.choice([3, 12, 60, 200])))
    passage = " ".join(pick.choices(words, k=40))
    for i in range(120, 180):
        source = found[i % 10 + 3].split()
        for _ in range(pick.randint(0, 4)):
            source[pick.randrange(len(source))] = pick.choice(words)
        found[i] = " ".join(source) + (f"\n{passage}" if i % 3 == 0 else "")
    # odd texts: none, empty, blank, one word, characters of several bytes, one long word, a repeated unit
    found |= dict(enumerate([None, "", " \t\n ", "Word", "Ünï çødé 漢字 " * 9, "x" * 3000, "ab " * 700, "ÜNÏ a b\x1cc " * 6], 200))
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts, one row twice, with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "xx", 5, "b", 0.5) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
