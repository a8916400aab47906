"""Each corpus operator on small rows, odd ones included, against brute force, exact round trips or held-out rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chronicle.llm import near_duplicates, passage_dedup, topk_search
from chronicle.llm.byte_bpe import ByteBpe, encode_digests, read_ranks
from chronicle.llm.components import connected_components
from chronicle.llm.example_findings import example_findings
from chronicle.llm.html_text import extract_main_text, main_text
from chronicle.llm.language_id import identify_languages
from chronicle.llm.line_labels import judge_quality
from chronicle.llm.packing import pack_documents
from chronicle.llm.pretokens import PATTERN, tokenizer_file
from chronicle.llm.repeats import repeat_classes
from chronicle.llm.secrets_scan import MASK, find_secrets, redact_secrets
from chronicle.llm.sharding import place_in_shards

# "id", "cuts", "runs" and "window" are names that the operators use inside.
DOCUMENTS = "doc_id long, text string, lang string, id string, cuts int, runs int, window int"
# Random words of no meaning, made up for these tests.
rng = random.Random(3)
WORDS = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(400)]


def words(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


BASE = words(300)
ODD = ["", None, " ", "\n\n", "a", "é" * 130, "x" * 250, "ab" * 120 + "\0" + "ab" * 120, "漢字 " * 60, words(3000), "one two", "one two", "tail \n", "<|endoftext|>"]
TEXTS = [*ODD, BASE, BASE, BASE.replace(BASE.split()[100], "changed"), words(40) + "\n" + BASE[200:900] + "\n" + words(40), BASE[:450] + words(200)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", "i", 1, 1, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i != 6)) for i in range(len(TEXTS))], "doc_id long, quality int")


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "TILE_ROWS", 7)
    monkeypatch.setattr(topk_search, "FAN_IN", 3)
    gen = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in gen.integers(-3, 4, 4) / 7]) for i in range(120)]
    vectors += [(200 + i, vectors[0][1]) for i in range(30)]  # ties
    odd = [(300, None), (350, [1.0, None, 0.0, 0.0]), (400, [float("nan")] * 4), (450, [1.0, 2.0]), (None, [1.0] * 4), (500, [float("inf")] * 4)]
    df = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>").withColumn("shard", F.lit("x"))
    got = topk_search.top_k_search(df, F.col("vec_id") % 50 == 0, 5, 256).collect()
    ids, matrix = np.array([v[0] for v in vectors]), np.floor(256 * np.array([v[1] for v in vectors])).astype(int)
    want = []
    for i in np.flatnonzero(ids % 50 == 0):
        scores = matrix @ matrix[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        want += [(ids[i], rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_near_duplicates(docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs).collect()}
    at = TEXTS.index(BASE)
    assert len(found) == len(TEXTS)
    assert found[at].class_id == found[at + 1].class_id == found[at + 2].class_id == at
    assert found[TEXTS.index("one two") + 1].class_id == TEXTS.index("one two")
    assert all(found[i].kept for i in found if i not in (at + 1, at + 2, TEXTS.index("one two") + 1))


def test_components_of_stars_and_chains(spark):
    links = [(0, i) for i in range(1, 30)] + [(i, i + 1) for i in range(100, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(30), 0), **dict.fromkeys(range(100, 141), 100), 200: 200, 201: 200}


def test_quality_counts_equal_brute_force(docs, labels):
    for row in judge_quality(docs, labels).collect():
        text = TEXTS[row.doc_id] or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = Counter(tuple(own[i : i + 3]) for i in range(len(own) - 2))
        repeated = {i + k for i in range(len(own) - 2) if triples[tuple(own[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(own) < 50 or 2 * len(repeated) > len(own))
        assert not (row.base_failed and row.kept)


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 1
    judged = judge_quality(docs, labels.where(~held_out)).where("NOT base_failed").join(labels.where(held_out), "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[0] < 0.15 and share[1] > 0.99


def test_repeat_classes_equal_brute_force():
    gen = np.random.default_rng(0)
    for length in (1, 3, 6):
        text = np.concatenate([np.append(gen.integers(1, 4, 40), 0) for _ in range(4)]).astype(np.uint8)
        order, classes = repeat_classes(text, length)
        class_of = dict(zip(order.tolist(), classes.tolist()))
        strings: dict[bytes, set[int]] = {}
        for i in range(len(text) - length + 1):
            strings.setdefault(text[i : i + length].tobytes(), set()).add(class_of[i])
        strings = {s: c for s, c in strings.items() if 0 not in s}
        assert all(len(c) == 1 for c in strings.values())
        assert len({min(c) for c in strings.values()}) == len(strings)


@pytest.mark.parametrize("anchor_runs", [20_000, 1])
def test_earlier_passages_equal_brute_force(docs, monkeypatch, anchor_runs):
    monkeypatch.setattr(passage_dedup, "ANCHOR_RUNS", anchor_runs)
    found = {r.doc_id: r for r in passage_dedup.repeated_byte_digests(docs).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            gone[at : at + 100] |= string in seen
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (found[i].n_bytes, found[i].n_removed, found[i].kept_sha256) == (len(data), gone.sum(), hashlib.sha256(kept).hexdigest()), i
        assert found[i].n_spans == np.count_nonzero(np.diff(np.concatenate(([0], gone.astype(int)))) == 1)
    assert passage_dedup.without_earlier_passages(docs).schema == docs.schema


def test_packing_holds_every_token_once(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = pack_documents(docs, capacity=256, open_windows=3).collect()
    sequences: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert max(sequences.values()) <= 256
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for piece in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + piece.length].tobytes()))
            at += piece.length
        assert at == len(ids)


def test_sharding_moves_rows_only_into_a_new_shard(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("bucket"))
    rows = place_in_shards(df.unionByName(df.limit(3)), 8).collect()
    for shard in range(8):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own))) and 400 < len(own) < 600
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}
    assert {(r.size, r.text_crc32) for r in rows} == {(3, zlib.crc32("é".encode()))}
    assert place_in_shards(spark.createDataFrame([(None, None)], "doc_id long, text string")).first().slot == 0


def test_secrets_are_found_and_masked(spark):
    findings = example_findings(600, seed=99)  # made up, and other ones than the forest is fitted on
    df = spark.createDataFrame([(i, f.text) for i, f in enumerate(findings)] + [(-1, None), (-2, "")], "doc_id long, text string")
    found = {(r.doc_id, r.start, r.secret) for r in find_secrets(df).collect()}
    hits = [any(f.text[f.start : f.end] in secret or secret in f.text[f.start : f.end] for d, _, secret in found if d == i) for i, f in enumerate(findings)]
    assert np.mean([hit == f.is_secret for hit, f in zip(hits, findings)]) > 0.95
    assert all(findings[d].text[start:].startswith(secret) for d, start, secret in found)
    masked = {r.doc_id: r.text for r in redact_secrets(df).collect()}
    assert masked[-1] is None and masked[-2] == ""
    assert all(secret not in masked[d] and MASK in masked[d] for d, _, secret in found)


def test_main_text_of_pages(spark):
    article = "<article><h1>A&amp;B</h1><p>One\n  <b>two</b><br>three<p>Short.<ul><li>x</ul><div class='comments'>no</div></article>"
    page = f"<html><head><title>no</title></head><body><nav><a href=/>no</a></nav><div class='ad'>no no no no no no no no</div>{article}<aside>no</aside><footer>no</footer>"
    assert main_text(page) == "A&B\nOne two three\nShort.\nx"
    links = "<div><a>a</a><a>b</a></div><div><a>c</a></div>"
    assert main_text(f"<body>{links}<div><p>{BASE}</p><p>End.</p></div>{links}") == f"{BASE}\nEnd."
    rows = extract_main_text(spark.createDataFrame([(1, None, None), (2, "u", "<p"), (3, "u", page)], "page_id long, url string, html string")).collect()
    assert [(r.page_id, r.n_chars) for r in sorted(rows)] == [(1, 0), (2, 0), (3, len(main_text(page)))]


def test_languages_of_held_out_texts(spark):
    parts = {"aa": ["the", "ing", "er", "on", "wh"], "bb": ["sch", "ung", "keit", "ein", "zu"]}
    rows = [(i, " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(12)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(900, None, "aa"), (901, "12 !", "aa"), (902, "x" * 400, None)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i in found)
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[:120]]) > 0.97
    assert found[900].lang_pred == found[901].lang_pred == "und" != found[902].lang_pred


def test_byte_bpe_equals_tiktoken_and_decodes(docs):
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(ranks)
    odd = ["".join(rng.choice(["a", "b ", " ", "\n", "\t", "'s", "é", "12", "!", "　", "漢", "\0"]) for _ in range(12)) for _ in range(300)]
    assert all(bpe.encode(t) == reference.encode_ordinary(t) and bpe.decode(bpe.encode(t)) == t.encode() for t in odd)
    for row in encode_digests(docs).collect():
        ids = reference.encode_ordinary(TEXTS[row.doc_id] or "")
        want = (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((TEXTS[row.doc_id] or "").encode()).hexdigest())
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == want


def test_empty_tables_give_no_rows(docs, labels, spark):
    none = docs.limit(0)
    for result in (
        near_duplicates.near_duplicate_classes(none), judge_quality(none, labels), passage_dedup.repeated_byte_digests(none), pack_documents(none),
        place_in_shards(none), find_secrets(none), identify_languages(none), encode_digests(none),
        topk_search.top_k_search(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert result.count() == 0
