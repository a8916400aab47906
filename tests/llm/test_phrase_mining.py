"""Collocations against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from chronicle.llm import phrase_mining
from chronicle.llm.phrase_mining import collocations


def every_collocation(rows: list[tuple], least: int, best: int) -> list[tuple]:
    """The ranked phrases from full counts in memory."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for _, text, lang in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        total = sum(n for phrase, n in own.items() if len(phrase) == 1)
        frequent = {phrase: n for phrase, n in own.items() if n >= least and len(phrase) > 1}
        inside: Counter = Counter()
        for phrase, n in frequent.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    part = phrase[at : at + size]
                    inside[part] = max(inside[part], n)
        scored = []
        for phrase, a in frequent.items():
            if inside[phrase] < a:
                score, k = min((1000 * a * total // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


@pytest.mark.parametrize("share", [0.3, 4.0])
def test_collocations_equal_full_counts(spark, monkeypatch, share):
    # With the higher share the sample proposes too little, and further passes have to make up for it.
    monkeypatch.setattr(phrase_mining, "SAMPLE_SHARE", share)
    rng = random.Random(8)
    vocabulary = ["Red", "red", "cat", "é", "漢", "dog", "a", "of", " ", "x-1", "\0"]
    sayings = ["once upon a time there", "Red Cat\tof  é", "dog of of of dog"]
    rows = [(i, "".join(rng.choice(vocabulary + sayings * 2) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(30)), rng.choice(["aa", "aa", "bb", None])) for i in range(300)]
    rows += [(301, None, "aa"), (302, "", None), (303, " ?!", "cc"), (None, "once upon a time there", "aa"), rows[0], (304, "w" * 5000, "bb")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, phrase string, n int").repartition(3)
    for least, best in ((20, 1000), (60, 7)):
        assert sorted(tuple(r) for r in collocations(docs, least, best).collect()) == every_collocation(rows, least, best)
    assert collocations(docs.limit(0)).count() == 0
