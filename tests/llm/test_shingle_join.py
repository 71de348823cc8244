from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from airmart.llm import shingle_join
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_hand(texts: dict[int, str | None]) -> set[tuple[int, int, int]]:
    """Every pair compared, linked texts joined."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(UPPER))
        sets[i] = {tuple(words[k:k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    found = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 90 * len(sets[a] | sets[b]):
            old, new = max(found[a], found[b]), min(found[a], found[b])
            found = {i: new if c == old else c for i, c in found.items()}
    return {(i, len(sets[i]), found[i]) for i in texts}


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_odd_texts_against_all_pairs(odd_docs, odd_texts, no_docs):
    found = shingle_join.linked_documents(odd_docs)
    assert found.count() == len(odd_texts) + 2
    assert rows(found) == by_hand(odd_texts)
    assert shingle_join.linked_documents(no_docs).count() == 0


@pytest.mark.parametrize("boundary", [None, 28])
def test_every_size_against_all_pairs(spark, monkeypatch, boundary):
    """Texts of 1 to 45 words and longer ones, with words cut, added and changed at their ends."""
    if boundary is not None:
        monkeypatch.setattr(shingle_join, "best_boundary", lambda sizes: boundary)
    rng, texts = random.Random(5), {}
    for n in [*range(1, 46), 90, 200, 400]:
        base = prose(n, n).split()
        for k in range(4):
            words = base[min(k, n - 1) * (k % 2):] + [f"New{rng.randrange(3)}"] * (k // 2)
            if k == 3 and n > 20:
                words[0] = "other"
            texts[len(texts)] = " ".join(words).upper() if k == 2 else "\n".join(words)
    expected = by_hand(texts)
    assert len({r[2] for r in expected}) < len(texts) - 60
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    assert rows(shingle_join.linked_documents(docs)) == expected


def test_boundary_follows_the_cost():
    assert shingle_join.best_boundary({}) == 0
    assert shingle_join.best_boundary({s: (10, 1e9) for s in range(1, 29)}) == 28
    assert shingle_join.best_boundary({s: (10, 20.0) for s in range(1, 29)}) < 12
