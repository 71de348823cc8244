from __future__ import annotations

from collections import defaultdict

import pytest

from airmart.llm import mixing


def targets_by_hand(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Divide by weight, cut off what is too much and divide that again, until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    open_, target, left = set(names), {}, 1.5 * sum(sizes.values())
    while open_:
        part = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if part[s] > 2 * sizes[s]}
        if not full:
            return target | part
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "abcdefg"[min(6, i % 13)] if i % 11 else None, (i * 37) % 200) for i in range(700)]
    return spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")


def test_targets(docs):
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += r.size
    found = {r.source: r.target for r in mixing.source_targets(docs).collect()}
    assert found == pytest.approx(targets_by_hand(sizes))


def test_mixture_takes_its_targets(docs):
    targets = mixing.source_targets(docs)
    rows = mixing.mix(docs, targets, block=100).collect()
    size = {r.doc_id: r.size for r in docs.collect()}
    taken, blocks = defaultdict(int), defaultdict(int)
    for r in rows:
        assert 0 <= r.first_word and r.first_word + r.n_words <= size[r.doc_id]
        taken[r.source] += r.n_words
        blocks[r.source, r.block] += r.n_words
    goals = {r.source: r.target for r in targets.collect()}
    assert all(abs(taken[s] - goals[s]) <= 0.5 for s in goals)
    # Only the last block of a source may be short.
    last = {s: max(b for x, b in blocks if x == s) for s, _ in blocks}
    assert all(n == 100 for (s, b), n in blocks.items() if b < last[s])
    # Every stretch of the schedule is near the whole in its proportions.
    slots = {(r.slot, r.source) for r in rows}
    for begin in (0, 200, 500):
        part = [s for at, s in slots if begin <= at < begin + 200]
        for s, goal in goals.items():
            assert abs(part.count(s) - 200 * goal / sum(goals.values())) <= 8


def test_odd_documents(odd_docs, no_docs):
    drawn = mixing.draw(odd_docs)
    assert drawn.schema == odd_docs.schema
    assert not {0, 1, 2} & {r.doc_id for r in drawn.collect()}
    assert mixing.draw(no_docs).count() == 0
