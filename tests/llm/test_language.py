from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from airmart.llm import language
from airmart.llm.textscan import texts
from tests.llm.conftest import COLUMNS, document

SYLLABLES = {"aa": "ka to mi ru ne so", "bb": "sch ung ver ein lich tz", "cc": "éau oi ré ê ille çon"}


def invented(lang: str, seed: int, words: int = 40) -> str:
    rng, parts = random.Random(seed), SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(words))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = language.Network(["a", "b", "c"])
    data, label = rng.integers(97, 103, (7, 5)).astype(np.uint8), rng.integers(0, 3, 5)

    def loss() -> float:
        found = model.positions(data).astype(float)
        return -np.log(found[:, np.arange(5), label]).mean()

    traces = ([], [])
    error = model.positions(data, traces)
    error[:, np.arange(5), label] -= 1
    error /= 35
    found = (model.layers[0].gradient(data, traces[0], error)
             + model.layers[1].gradient(data[::-1], traces[1], error[::-1]))
    for w, g in zip([w for layer in model.layers for w in layer.weights()], found, strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old = w[at]
        w[at] = old + 0.01
        above = loss()
        w[at] = old - 0.01
        below = loss()
        w[at] = old
        assert abs(g[at] - (above - below) / 0.02) < 0.02 * abs(g[at]) + 1e-4


def test_held_out_accuracy(spark):
    rows = [document(i, invented(lang, i), lang) for i, lang in
            ((i, list(SYLLABLES)[i % 3]) for i in range(600))]
    docs = spark.createDataFrame(rows, COLUMNS)
    model = language.train(docs.where("doc_id < 400"))
    found = language.predict(docs.where("doc_id >= 400"), model).collect()
    assert len(found) == 200
    assert np.mean([r.lang_pred == list(SYLLABLES)[r.doc_id % 3] for r in found]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(odd_docs, odd_texts, no_docs):
    found = language.predict(odd_docs, language.Network(["xx", "yy"])).collect()
    assert len(found) == len(odd_texts) + 2
    unknown = {r.doc_id for r in found if r.lang_pred == "und"}
    assert unknown == {0, 1, 2, 14, 15}
    assert {r.lang_pred for r in language.predict(odd_docs, language.train(no_docs)).collect()} == {"und"}
    assert language.predict(no_docs, language.Network(["xx"])).count() == 0


def test_a_long_text_is_read_whole():
    model = language.Network(["a", "b"])
    parts = [bytes([65 + i]) * language.SPAN for i in range(5)]
    whole = model.documents(texts(pa.array([b"".join(parts).decode()])))
    single = model.documents(texts(pa.array([p.decode() for p in parts])))
    assert np.allclose(whole[0], single.mean(0), atol=1e-5)
