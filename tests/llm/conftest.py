"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard int, " \
          "size string, n_words string, band string, slot string, target string, key string"


def prose(seed: int, n: int = 60, words: int = 400) -> str:
    """Invented prose without a repeated run of words."""
    rng = random.Random(seed)
    return " ".join("w" + format(rng.randrange(words ** 3), "x") for _ in range(n))


def document(doc_id: int, text: str | None, lang: str | None = "en", source: str | None = "a"):
    """A row of documents with extra columns whose names an operator might use itself."""
    return (doc_id, text, lang, source, len(text or ""), 9, "s", "n", "b", "l", "t", "k")


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Null, empty, blank, short, long, repeated, accented and symbol-laden texts."""
    base = prose(1)
    return {
        0: None, 1: "", 2: " \t\n", 3: "one", 4: "one two three", 5: base, 6: base,
        7: base.replace(" ", "  ", 3), 8: base + " more", 9: prose(2), 10: "é" * 700 + " ñandú €",
        11: "la la " * 400, 12: "\n".join(["same line here"] * 30), 13: prose(3, 30_000),
        14: "# $ % & | < > * " * 10, 15: None, 16: "x" * 399, 17: "y" * 401, 18: prose(2) + "\n" + base,
    }


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [document(i, text, lang=None if i % 5 == 0 else "en", source=None if i % 7 == 3 else f"s{i % 3}")
            for i, text in odd_texts.items()]
    return spark.createDataFrame([*rows, rows[9], rows[0]], COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
