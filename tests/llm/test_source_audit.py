from __future__ import annotations

import duckdb
import numpy as np
import pytest

from airmart.llm import source_audit
from tests.helpers import bag
from tests.llm.conftest import COLUMNS, document


def by_sql(path: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return con.execute(source_audit.SOURCE_DIVERGENCE_SQL).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder):
    found = source_audit.run_source_divergence(spark, f"{data_root}/{folder}")
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    expected = by_sql(f"{data_root}/{folder}/documents.parquet")
    assert expected and bag(found.collect()) == bag(expected)


def test_odd_rows_match_sql(spark, odd_docs, no_docs, tmp_dir, monkeypatch):
    monkeypatch.setattr(source_audit, "MOST_ROWS", 8)
    # Words tie in value and are told apart by their bytes; one source has no word at all.
    ties = [document(100 + i, "Zeta éa ÉA b-c word_é a\0b " + "x" * (i % 3), "xx", f"s{i % 4}") for i in range(40)]
    silent = [document(200, "", "xx", "silent"), document(201, None, None, None), document(202, "9 9", "yy", "b"),
              document(203, "rare", "yy", "a")]
    docs = odd_docs.unionByName(spark.createDataFrame(ties + silent, COLUMNS)).repartition(5)
    docs.write.parquet(f"{tmp_dir}/docs")
    found = bag(source_audit.source_divergence(docs).collect())
    assert found == bag(by_sql(f"{tmp_dir}/docs/*.parquet"))
    assert source_audit.source_divergence(no_docs).count() == 0


def test_shares_of_large_counts_are_exact():
    n, total = [0, 5, 10 ** 12, 7 * 10 ** 14], [3, 7, 10 ** 12 + 9, 9 * 10 ** 14]
    assert source_audit.shares(np.array(n), np.array(total)).tolist() == [
        1 + 10 ** 9 * (a + 2) // b for a, b in zip(n, total, strict=True)]
