from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airmart.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured_by_hand(text: str | None) -> dict[str, int]:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1
                for k in range(5)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def test_measurements_of_odd_texts(odd_docs, odd_texts):
    rows = quality.ledger(odd_docs).collect()
    assert len(rows) == len(odd_texts) + 2
    for row in rows:
        expected = measured_by_hand(odd_texts[row.doc_id])
        assert {name: row[name] for name in quality.MEASURES} == expected, row.doc_id


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("ab é#\n\t", max_size=60)), max_size=6))
def test_measurements_of_any_texts(texts):
    found = quality.measure(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert {name: int(v[i]) for name, v in found.items()} == measured_by_hand(text)


def test_policies_and_ablation(odd_docs):
    rows = quality.ledger(odd_docs)
    kept = {r.doc_id for r in rows.where(quality.passes("v1")).collect()}
    assert {5, 6, 9, 13} <= kept and not kept & {0, 1, 2, 3, 4, 11, 12, 14}
    alone = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality.ablation(rows, "v1").collect()}
    masks = [r.failed_rules for r in rows.collect()]
    for bit, rule in enumerate(quality.RULES):
        assert alone[rule] == (sum(m >> bit & 1 for m in masks), sum(m == 1 << bit for m in masks))


def test_kept_documents_are_unchanged(odd_docs, no_docs):
    kept = quality.keep_good(odd_docs)
    assert kept.schema == odd_docs.schema
    whole = {tuple(r) for r in odd_docs.collect()}
    assert {tuple(r) for r in kept.collect()} <= whole
    assert quality.keep_good(no_docs).count() == 0
