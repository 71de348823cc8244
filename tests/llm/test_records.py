from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from airmart.llm import records
from tests.llm.conftest import COLUMNS, document


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, odd_docs, odd_texts, tokenizer, tmp_dir):
    folder = f"{tmp_dir}/records"
    records.write_records(odd_docs, folder, tokenizer, 2)
    coder = Tokenizer.from_file(tokenizer)
    expected = {i: [*coder.encode(t or "", add_special_tokens=False).ids, 2]
                for i, t in odd_texts.items()}
    found = records.read_records(spark, folder).collect()
    assert len(found) == len(odd_texts) + 2
    assert {r.doc_id: r.ids for r in found} == expected
    some = records.read_records(spark, folder, odd_docs.where("doc_id in (5, 13)")).collect()
    assert {r.doc_id: r.ids for r in some} == {i: expected[i] for i in (5, 13)}
    for r in spark.read.parquet(f"{folder}/index").collect():
        ids = np.array(expected[r.doc_id], "<u4")
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))


def test_words_alone_encode_like_whole_texts(tokenizer):
    import pyarrow as pa

    from airmart.llm.textscan import texts
    lines = ["It's 12% OFF!!  <|endoftext|> Ünïcödé x é", "", "ΣΑΣ a\vb 你好 ... don't"]
    ids, ends = records.WordEncoder(records.open_tokenizer(tokenizer)).encode(texts(pa.array(lines)))
    coder = Tokenizer.from_file(tokenizer)
    for line, a, b in zip(lines, ends[:-1], ends[1:], strict=True):
        assert ids[a:b].tolist() == coder.encode(line, add_special_tokens=False).ids


def test_tokenizers_that_keep_white_space(spark, odd_docs, odd_texts, tokenizer, tmp_dir):
    assert records.splits_at_spaces(records.open_tokenizer(tokenizer))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coder = records.open_tokenizer(path)
    assert not records.splits_at_spaces(coder)
    records.write_records(odd_docs, f"{tmp_dir}/bytes", path, 50256)
    found = {r.doc_id: r.ids for r in records.read_records(spark, f"{tmp_dir}/bytes").collect()}
    assert found == {i: [*coder.encode(t or "", add_special_tokens=False).ids, 50256] for i, t in odd_texts.items()}


def test_word_pieces_that_join_over_spaces():
    coder = Tokenizer(WordLevel({"a": 0, "b": 1, "a b": 2, "?": 3}, unk_token="?"))
    assert not records.splits_at_spaces(coder)
    coder.pre_tokenizer = WhitespaceSplit()
    assert records.splits_at_spaces(coder)
    coder.add_tokens(["a b"])
    assert not records.splits_at_spaces(coder)


def test_no_documents(spark, no_docs, tokenizer, tmp_dir):
    records.write_records(no_docs, f"{tmp_dir}/none", tokenizer, 2)
    assert records.read_records(spark, f"{tmp_dir}/none").count() == 0


def test_damage_is_noticed():
    record = records.frame(7, np.arange(5, dtype=np.uint16), 2)
    assert records.unframe(record + b"\n", 0)[0] == 7
    for at in (0, 9, 20, len(record) - 1):
        broken = bytearray(record)
        broken[at] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            records.unframe(bytes(broken), 0)


def test_order_over_files(spark, tokenizer, tmp_dir, monkeypatch):
    monkeypatch.setattr(records, "RECORDS_PER_FILE", 3)
    docs = spark.createDataFrame([document(i, f"text {i}") for i in range(40, 0, -1)], COLUMNS)
    docs.write.parquet(f"{tmp_dir}/source/documents.parquet")
    rows = records.run_token_records(spark, f"{tmp_dir}/source", tokenizer).orderBy("start").collect()
    assert [r.doc_id for r in rows] == list(range(1, 41))
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
