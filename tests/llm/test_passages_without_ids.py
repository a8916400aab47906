"""Repeated passages in documents without an id."""

from __future__ import annotations

import random

from chronicle.llm.passage_dedup import repeated_byte_digests


def test_many_texts_without_an_id_stay_apart(spark):
    rng = random.Random(4)  # letters of no meaning, made up for this test
    shared = "".join(rng.choice("abcdefgh ") for _ in range(150))
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(120)) + shared for _ in range(1500)]
    found = repeated_byte_digests(spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string").repartition(2)).collect()
    assert len(found) == len(texts)
    # Only the first text keeps the shared part; chance may add a byte or so that also fits before it.
    assert sorted(r.n_removed >= 150 for r in found) == [False] + [True] * (len(texts) - 1)
    assert all(r.n_removed < 160 and r.n_spans <= 1 for r in found)
