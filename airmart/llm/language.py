"""Language identification by a recurrent network over bytes.

Two gated recurrent layers read a text byte by byte, one forwards and one backwards.  Both
states together give every position a probability for each language; a document gets the
mean over its positions.  The network is small, is trained here by backpropagation through
time, and reads texts in pieces of ``SPAN`` bytes, so that a long text is many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.llm.textscan import Texts, slices, texts

SPAN = 128
HIDDEN = 8
SAMPLE_PER_LANGUAGE = 800
"""Labelled documents of each language, one stretch of text of each, that train the network."""


def pieces(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The texts in pieces, one per column and filled up with zeros, and the text of each."""
    count = -(-np.diff(t.offsets) // SPAN)
    owner = np.repeat(np.arange(len(t)), count)
    start = t.offsets[owner] + SPAN * (np.arange(len(owner)) - (np.cumsum(count) - count)[owner])
    at = start + np.arange(SPAN)[:, None]
    inside = at < t.offsets[owner + 1]
    return np.where(inside, t.data[np.where(inside, at, 0)] if len(t.data) else 0, 0), owner


def squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + abs(x)) in place: between -1 and 1 like tanh, at a fifth of its cost."""
    size = np.abs(x)
    size += 1
    x /= size
    return x


class Layer:
    """A gated recurrent layer whose input is a byte.

    The read matrices hold what each byte adds to the gates (update and reset) and to the
    new state, the keep matrices what the last state adds to them.
    """

    def __init__(self, rng: np.random.Generator, n_out: int) -> None:
        def drawn(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.read_gates, self.read_new = drawn(256, 2 * HIDDEN), drawn(256, HIDDEN)
        self.keep_gates, self.keep_new = drawn(HIDDEN, 2 * HIDDEN), drawn(HIDDEN, HIDDEN)
        self.write = drawn(HIDDEN, n_out)

    def weights(self) -> list[np.ndarray]:
        return [self.read_gates, self.read_new, self.keep_gates, self.keep_new, self.write]

    def run(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """What the states add to the scores of each position; ``trace`` gets each step."""
        state = np.zeros((data.shape[1], HIDDEN), np.float32)
        out = np.empty((*data.shape, self.write.shape[1]), np.float32)
        for step, byte in enumerate(data):
            byte = byte.astype(np.intp)
            gates = state @ self.keep_gates
            gates += self.read_gates.take(byte, 0, mode="clip")
            squash(gates)
            gates *= np.float32(0.5)
            gates += np.float32(0.5)
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            kept = state @ self.keep_new
            new = reset * kept
            new += self.read_new.take(byte, 0, mode="clip")
            squash(new)
            before, state = state, state - new
            state *= update
            state += new
            np.matmul(state, self.write, out=out[step])
            if trace is not None:
                trace.append((before, gates, kept, new, state))
        return out

    def gradient(self, data: np.ndarray, trace: list, error: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time: the gradients of :meth:`weights`."""
        keep_gates, keep_new = np.zeros_like(self.keep_gates), np.zeros_like(self.keep_new)
        write = np.zeros_like(self.write)
        inputs = np.empty((*data.shape, 3 * HIDDEN), np.float32)
        later = np.zeros((data.shape[1], HIDDEN), np.float32)
        for step in range(len(data) - 1, -1, -1):
            before, gates, kept, new, state = trace[step]
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            write += state.T @ error[step]
            later = later + error[step] @ self.write.T
            d_new = later * (1 - update) * (1 - np.abs(new)) ** 2
            d_gates = np.concatenate([later * (before - new), d_new * kept], 1)
            d_gates *= 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
            d_kept = d_new * reset
            inputs[step] = np.concatenate([d_gates, d_new], 1)
            keep_gates += before.T @ d_gates
            keep_new += before.T @ d_kept
            later = later * update + d_gates @ self.keep_gates.T + d_kept @ self.keep_new.T
        order = np.argsort(data.ravel(), kind="stable")
        byte, begin = np.unique(data.ravel()[order], return_index=True)
        read = np.zeros((256, 3 * HIDDEN), np.float32)
        read[byte] = np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN)[order], begin)
        return [read[:, :2 * HIDDEN], read[:, 2 * HIDDEN:], keep_gates, keep_new, write]


class Network:
    """Both layers and the languages that their scores stand for."""

    def __init__(self, languages: list[str], seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.layers = [Layer(rng, len(languages)) for _ in range(2)]

    def positions(self, data: np.ndarray, traces: tuple = (None, None)) -> np.ndarray:
        """The probability of each language at each position of each piece."""
        score = self.layers[0].run(data, traces[0])
        score += self.layers[1].run(data[::-1], traces[1])[::-1]
        score -= score.max(-1, keepdims=True)
        np.exp(score, out=score)
        score /= score.sum(-1, keepdims=True)
        return score

    def fit(self, data: np.ndarray, label: np.ndarray, steps: int = 200, batch: int = 192,
            rate: float = 0.02, seed: int = 0) -> None:
        """Lower the cross-entropy of all positions by Adam, on batches drawn at random."""
        rng = np.random.default_rng(seed)
        weights = [w for layer in self.layers for w in layer.weights()]
        mean, spread = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            drawn = rng.integers(0, data.shape[1], batch)
            part, traces = data[:, drawn], ([], [])
            error = self.positions(part, traces)
            error[:, np.arange(batch), label[drawn]] -= 1
            error *= (part > 0)[:, :, None] / np.float32(max(1, (part > 0).sum()))
            found = (self.layers[0].gradient(part, traces[0], error)
                     + self.layers[1].gradient(part[::-1], traces[1], error[::-1]))
            now = rate * (1 - step / (steps + 1))
            for w, g, m, v in zip(weights, found, mean, spread, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def documents(self, t: Texts) -> np.ndarray:
        """The mean probability of each language over the bytes of each text."""
        total = np.zeros((len(t), len(self.languages)))
        data, owner = pieces(t)
        for at in range(0, len(owner), 4096):
            part = data[:, at:at + 4096]
            found = np.einsum("tnl,tn->nl", self.positions(part), (part > 0).astype(np.float32))
            np.add.at(total, owner[at:at + 4096], found)
        return total / np.maximum(1, total.sum(1, keepdims=True))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Network:
    """A network for the languages of ``labelled``: ``doc_id, text, lang``.

    About ``per_language`` documents of each language, chosen by a hash of their id, give
    one stretch of up to twice ``SPAN`` characters from anywhere in their text.  Only those
    reach the driver.  Rows without text or language teach nothing.
    """
    labelled = labelled.where("lang is not null and length(text) > 0")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    model = Network(languages)
    if not languages:
        return model
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, min(1.0, per_language / counts[name])).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit(1), "doc_id"),
                   F.greatest(F.length("text") - 2 * SPAN, F.lit(0)) + 1).cast("int") + 1
    rows = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
            .select("lang", F.substring("text", place, F.lit(2 * SPAN)).alias("text"))
            .limit(2 * per_language * len(languages)).toPandas())
    data, owner = pieces(texts(pa.array(rows["text"], pa.string())))
    if len(owner):
        model.fit(data, np.searchsorted(languages, rows["lang"].to_numpy(str))[owner])
    return model


def predict(docs: DataFrame, model: Network) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its text alone.

    The score is the mean probability of the predicted language.  A null text or one without
    a letter is ``und`` with a score of 0, and so is every text if the model knows no language.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, column in slices(batch, batch.column("text")):
                found = model.documents(texts(column))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.array([model.languages[i] for i in found.argmax(1)], pa.string()),
                     pa.array(found.max(1), pa.float64())], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        letters = F.lit(False)
    rows = docs.select("doc_id", F.when(letters, F.col("text")).alias("text"))
    schema = rows.select("doc_id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    read = rows.where("text is not null").mapInArrow(scan, schema)
    return read.unionByName(rows.where("text is null").select(
        "doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score")))


def run_language_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, with a third of them held out from training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
