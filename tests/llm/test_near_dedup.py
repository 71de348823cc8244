from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np

from airmart.llm import linking, near_dedup
from airmart.llm.textscan import mix
from tests.llm.conftest import document, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(text: str) -> set[tuple[str, ...]]:
    words = WORD.findall(text)
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def classes_by_hand(texts: dict[int, str | None]) -> dict[int, int]:
    """Every pair compared, linked texts joined."""
    found, sets = {i: i for i in texts}, {i: runs(t or "") for i, t in texts.items()}
    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if texts[a] is not None and (texts[a] == texts[b] or common and
                                     common >= 0.8 * len(sets[a] | sets[b])):
            old, new = max(found[a], found[b]), min(found[a], found[b])
            found = {i: new if c == old else c for i, c in found.items()}
    return found


def edited(text: str, seed: int, edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_odd_texts_against_all_pairs(odd_docs, odd_texts, no_docs):
    found = near_dedup.near_duplicates(odd_docs).collect()
    assert len(found) == len(odd_texts) + 2
    assert {r.doc_id: r.class_id for r in found} == classes_by_hand(odd_texts)
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_edited_copies_against_all_pairs(spark):
    # Groups of copies with ever more edits: some pairs lie just above the limit, some below.
    texts = {g * 20 + i: edited(prose(g, 200), g * 20 + i, i) for g in range(6) for i in range(12)}
    docs = spark.createDataFrame([document(i, t) for i, t in texts.items()],
                                 "doc_id bigint, text string, " + ", ".join(
                                     f"c{k} string" for k in range(2)) + ", n bigint, " + ", ".join(
                                     f"d{k} string" for k in range(7)).replace("d0 string", "d0 int"))
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == classes_by_hand(texts)
    kept = near_dedup.keep_one(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))


def test_pairs_inside_a_group_just_below_the_limit(spark, monkeypatch):
    # All texts fill in one form and are about 0.75 alike; a few pairs share some of their own part.
    form, texts = prose(50, 260), {}
    for i in range(240):
        own = prose(1000 + i, 40)
        if i % 12 == 1:
            own = " ".join(texts[i - 1].split()[260:270]) + " " + prose(1000 + i, 30)
        texts[i] = f"{form} {own}"
    expected = classes_by_hand(texts)
    assert 210 < len(set(expected.values())) < 240
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for size in (linking.GROUP_SETS, 50):
        monkeypatch.setattr(linking, "GROUP_SETS", size)
        found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
        assert found == expected


def test_texts_that_differ_in_repeats_alone(spark):
    # The second text of each pair says a third of the first one 200 times.
    texts = {}
    for i in range(0, 60, 2):
        texts[i] = prose(i, 90)
        texts[i + 1] = texts[i] + " " + " ".join([" ".join(texts[i].split()[:30])] * 200)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == classes_by_hand(texts) == {i: i - i % 2 for i in texts}


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(3)
    a, b = rng.integers(1, 9, 60).astype(float), rng.integers(0, 9, 60).astype(float)
    both = (a > 0) & (b > 0)
    exact = sum(1 / np.maximum(a / a[i], b / b[i]).sum() for i in np.flatnonzero(both))
    items = mix(np.arange(60, dtype=np.uint64))
    owner = np.concatenate([np.zeros(60, int), np.ones((b > 0).sum(), int)])
    found = near_dedup.signatures(owner, np.concatenate([items, items[b > 0]]),
                                  np.concatenate([a, b[b > 0]]), 2, 20_000)
    assert abs((found[0] == found[1]).mean() - exact) < 0.015


def test_documents_without_ids(spark):
    texts = [(None, prose(1)), (None, prose(1) + " more"), (7, prose(2)), (None, prose(2)), (None, None), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = near_dedup.near_duplicates(docs)
    assert found.count() == 6 and found.select("class_id").distinct().count() == 3
    kept = sorted((r.doc_id or 0, r.text or "") for r in near_dedup.keep_one(docs).collect())
    assert len(kept) == 3 and kept[0] == (0, "") and kept[1][1].startswith(prose(1)) and kept[2] == (7, prose(2))
