"""Links between near copies inside large families of texts from one template."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from chronicle.llm import near_duplicates
from chronicle.llm.textbytes import blocks


def _shingles(text: str) -> set[int]:
    return set(near_duplicates.shingles(next(blocks(pa.array([text]))))[1].tolist())


def test_links_inside_a_templated_family_equal_brute_force(spark):
    rng = random.Random(8)  # words of no meaning, made up for this test
    template = [f"t{i}" for i in range(240)]
    texts = []
    for i in range(120):
        own = template + [f"own{i}x{k}" for k in range(33)]
        texts.append(own)
        if i % 2 == 0:  # a near copy of this member only
            texts.append(own[:-26] + [f"copy{i}x{k}" for k in range(26)])
    rng.shuffle(texts)
    texts = [" ".join(t) for t in texts]
    sets = [_shingles(t) for t in texts]
    lowest = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((lowest[a], lowest[b]))
                lowest = [low if c == high else c for c in lowest]
    assert len(set(lowest)) == 120
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(lowest))


def test_copies_of_one_text_are_not_all_compared_with_each_other(spark, monkeypatch):
    rng = random.Random(5)  # words of no meaning, made up for this test
    template = [f"t{i}" for i in range(150)]
    texts = []
    for i in range(400):
        own = list(template)
        for k, at in enumerate(rng.sample(range(150), 1 + i % 3)):
            own[at] = f"own{i}x{k}"
        texts.append(" ".join(own))
    compared = []
    similar = near_duplicates._similar

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_similar", counted)
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    sizes = Counter(r.class_id for r in found.collect())
    sets = [_shingles(t) for t in texts]
    lowest = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if lowest[a] != lowest[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((lowest[a], lowest[b]))
                lowest = [low if c == high else c for c in lowest]
    assert sizes == Counter(lowest)
    assert sum(compared) < 20 * len(texts)
