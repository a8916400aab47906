"""Rows are sorted by whether their key is among others without moving the wide side."""

import pytest

from chronicle.operators import joins


@pytest.mark.parametrize("hashes", [joins.KEY_HASHES, 5])  # five hash values: nearly all keys share one
def test_rows_with_and_without_keys_make_up_all_rows(spark, monkeypatch, hashes):
    monkeypatch.setattr(joins, "KEY_HASHES", hashes)
    texts = [None, "", "a", "b"]
    rows = spark.createDataFrame([(n if n else None, texts[n % 4], n) for n in range(300)] * 2, "k long, t string, v int")
    keys = spark.createDataFrame([(n if n else None, texts[n % 4]) for n in range(0, 400, 3)] * 2 + [(5, "other")], "k long, t string")
    found, others = joins.rows_with_keys(rows, keys, ["k", "t"]), joins.rows_without_keys(rows, keys, ["k", "t"])
    assert sorted(r.v for r in found.collect()) == sorted([*range(0, 300, 3)] * 2)
    assert sorted(r.v for r in others.collect()) == sorted([n for n in range(300) if n % 3] * 2)
