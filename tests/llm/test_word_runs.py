"""Periodic runs of words against a search that tries every period."""

from __future__ import annotations

import random

import pytest

from chronicle.llm.word_runs import collapse_word_runs, find_runs, word_run_digests


def every_run(words: list, least_words: int, least_times: int = 3) -> list[tuple[int, int, int]]:
    """All maximal runs, found period by period."""
    found, n = [], len(words)
    for period in range(1, n // least_times + 1):
        at = 0
        while at + period < n:
            start = at
            while at + period < n and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            own = words[start : start + length]
            if length >= max(least_words, least_times * period) and not any(own[q:] == own[:-q] for q in range(1, period)):
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_words(rng: random.Random, size: int) -> list[int]:
    """Made-up words with many repetitions in and next to each other."""
    words: list[int] = []
    while len(words) < size:
        words += [rng.randrange(3) for _ in range(rng.randint(1, 9))] * rng.randint(1, 6)
    return words


@pytest.mark.parametrize("least_words", [3, 8, 24])
def test_runs_equal_brute_force(least_words):
    rng = random.Random(least_words)
    for _ in range(300):
        words = looping_words(rng, rng.randint(0, 90))
        assert find_runs(words, least_words) == every_run(words, least_words)


def test_texts_collapse_to_first_periods(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "a " * 23, "a " * 24, "é 漢\t" * 30, "x y " * 12 + "z " + "x y " * 12]
    texts += [" ".join(map(str, looping_words(rng, 200))) for _ in range(60)]
    texts.append(" ".join(str(i % 7000) for i in range(30_000)))  # one very long text with a long period
    rows = [(i, t, 5, "x") for i, t in enumerate(texts)] + [(None, texts[4], 5, "x"), (4, texts[4], 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, words string").repartition(3)
    found = collapse_word_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id if row.doc_id is not None else 4] or ""
        words = text.split()
        want = every_run(words, 24) if len(words) < 10_000 else [(0, 30_000, 7000)]
        assert [tuple(r) for r in row.runs] == want
        repeated = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_digests_name_the_most_repetitive_run(spark):
    text = " ".join(["a b c"] * 8 + ["-"] + ["d"] * 30 + ["-"] + ["e"] * 30)
    docs = spark.createDataFrame([(1, text), (2, "one two")], "doc_id long, text string")
    looping, plain = sorted(word_run_digests(docs).collect())
    assert (looping.n_runs, looping.start, looping.length, looping.period, looping.exponent_milli) == (3, 25, 30, 1, 30_000)
    assert (plain.n_runs, plain.start, plain.exponent_milli) == (0, None, None)
    assert plain.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # of an empty text
    assert word_run_digests(docs.limit(0)).count() == 0
