from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from airmart.llm import suffix_dedup
from tests.llm.conftest import COLUMNS, document, prose


def cut_by_hand(texts: list[bytes], length: int) -> list[tuple[int, int, bytes]]:
    """Bytes removed, stretches and rest of each text, by counting every passage."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        # Stretches that touch are one.
        starts = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((sum(gone), starts, bytes(c for c, g in zip(t, gone) if not g)))
    return out


def check(spark, texts: list[str | None], length: int) -> None:
    docs = spark.createDataFrame([document(i, t) for i, t in enumerate(texts)], COLUMNS)
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.rest))
             for r in suffix_dedup.remove_repeats(docs, length).collect()}
    expected = cut_by_hand([(t or "").encode() for t in texts], length)
    assert [found[i] for i in range(len(texts))] == expected


def test_odd_texts(spark, odd_texts):
    check(spark, list(odd_texts.values()), 400)


@pytest.mark.parametrize("length", [150, 400])
def test_shared_passages_of_every_length(spark, length):
    rng, passage = random.Random(length), prose(9, 200)
    texts = [prose(100, 300)]
    for i in range(60):
        size = length + rng.choice([-2, -1, 0, 1, 2, 40, 300])
        at = rng.randrange(len(passage) - size)
        texts.append(prose(i, rng.randrange(5, 80)) + passage[at:at + size] + prose(i + 500, 30))
    texts += ["ab" * length, "q" * (length + 1), texts[0][:length - 1] + "é" * length]
    check(spark, texts, length)


def test_documents_keep_their_columns(spark, odd_docs, no_docs):
    cut = suffix_dedup.cut_documents(odd_docs)
    assert cut.columns == odd_docs.columns
    rows = {r.doc_id: r for r in cut.collect()}
    assert rows[16].text == "x" * 399 and rows[13].key == "k"
    assert rows[9].text == "" and rows[9].n_chars == 0  # stands twice in the table
    assert suffix_dedup.cut_documents(no_docs).count() == 0


def test_passages_of_many_short_words(spark):
    rng, texts = random.Random(5), []
    passage = [f"{rng.randrange(26 ** 2):x}" for _ in range(80)]
    for i in range(40):
        size, at = rng.choice([49, 50, 51, 52, 70]), rng.randrange(10)
        texts.append([*prose(i, 20).split(), *passage[at:at + size], *prose(i + 500, 20).split()])
    texts += [["la"] * 52, ["lo"] * 51, ["a", "b", "c"] * 18, prose(900, 51).split(), []]
    seen = Counter(tuple(t[i:i + 51]) for t in texts for i in range(len(t) - 50))
    expected = []
    for t in texts:
        gone = {k for i in range(len(t) - 50) if seen[tuple(t[i:i + 51])] > 1 for k in range(i, i + 51)}
        expected.append([w for k, w in enumerate(t) if k not in gone])
    assert 0 < sum(map(len, expected)) < sum(map(len, texts))
    docs = spark.createDataFrame([document(i, " ".join(t)) for i, t in enumerate(texts)], COLUMNS)
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    found = {r.doc_id: r.text.split() for r in cut.collect()}
    assert [found[i] for i in range(len(texts))] == expected
