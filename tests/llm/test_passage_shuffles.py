"""How often the search for repeated passages moves the texts."""

from __future__ import annotations

from chronicle.llm.passage_dedup import without_earlier_passages


def test_texts_are_shuffled_once(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"a {passage}", "en"), (2, f"{passage} b", "en"), (3, None, None)], "doc_id long, text string, lang string")
    found = without_earlier_passages(docs)
    assert {(r.doc_id, r.text, r.lang) for r in found.collect()} == {(1, f"a {passage}", "en"), (2, " b", "en"), (3, None, None)}
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan
