"""Scan of documents for credentials.

Candidates are long runs of key-like characters with a digit or a changing case, every value assigned to a name
that speaks of secrets, whatever its length and characters, passwords in addresses, signed web tokens and whole
private keys.  A random forest then removes the false
positives, such as checksums, identifiers and numbers, by the candidate's length, character transitions and
dictionary coverage, by the path it may be part of, by the words around it, and by the formats of known keys.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronicle.llm.example_findings import KEY_FORMAT, Finding, example_findings
from chronicle.llm.forest import RandomForest
from chronicle.llm.pretokens import tokenizer_file
from chronicle.llm.textbytes import Block, blocks

LEAST_LENGTH = 16
#: Capitals after a small letter that make a run without a digit a candidate.
LEAST_CASE_CHANGES = 3
#: Bytes before and after a candidate in which its neighbours are looked for.
CONTEXT = 48
#: Share of the forest's votes that makes a candidate a secret.
LEAST_SCORE = 0.5
MASK = "[SECRET]"

_KEY_BYTE = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", dtype=np.uint8))
_DIGIT = np.isin(np.arange(256), np.frombuffer(b"0123456789", dtype=np.uint8))
_SMALL, _CAPITAL = (np.isin(np.arange(256), np.arange(ord(a), ord(a) + 26)) for a in "aA")

#: Neighbouring words that go with secrets, and with values that only look like them.
SECRET_WORDS = re.compile(r"token|secret|passw|(?<![a-z])pass(?![a-z])|pwd|api[_ -]?key|access[_ -]?key|private[_ -]?key|auth|bearer|credential|x-api")
HARMLESS_WORDS = re.compile(r"commit|sha\d*|md5|checksum|hash|digest|integrity|revision|uuid|guid|etag|blob|build|image|order|version|\bid\b|card|phone")
#: Values assigned to such a name, in quotes or up to the next white space, and private keys, also cut off ones.
_ASSIGNED = re.compile(
    rb"(?:token|secret|passw|passphrase|(?<![a-z])pass(?![a-z])|pwd|api[_ -]?key|access[_ -]?key|private[_ -]?key|credential|auth)[\w-]*[\"']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:(?:bearer|basic)[ \t]+)?"
    rb"(?:\"([^\"\n]+)\"|'([^'\n]+)'|([^\s\"'][^\s\"']*))",
    re.IGNORECASE,
)
_PRIVATE_KEY = re.compile(rb"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:(?!-----BEGIN)[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----|[A-Za-z0-9+/=\s]*)")
#: The password of a user in an address.
_IN_ADDRESS = re.compile(rb"://[^\s/:@\"'<>]{0,64}:([^\s/@\"']{1,256})@(?=[\w\[])")
_BEFORE_PASSWORD = re.compile(r"://[^\s/:@\"'<>]{0,64}:$")
_WEB_TOKEN = re.compile(rb"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}")
_PATH = re.compile(r"(?:https?:/|[\w.-]+)?(?:/[\w.-]+)*/[\w.-]*$")
_WORDS = re.compile(r"[a-z]{4,}")
_INNER_CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def read_dictionary(tokenizer_dir: str | None = None) -> frozenset[str]:
    """Whole words of four letters and more in a public vocabulary."""
    with open(tokenizer_file("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return frozenset(w[:-4] for w in vocabulary if w.endswith("</w>") and len(w) > 7 and w[:-4].isalpha() and w.isascii())


def describe(before: str, value: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """The features of one candidate between its neighbours."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    n, lower, near = len(value), value.lower(), before.lower()
    near = near.rsplit("\n", 1)[-1]
    parts = _WORDS.findall(_INNER_CAPITAL.sub(" ", value).lower())
    known = sum(len(p) for p in parts if p in dictionary)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, n - 1)
    sign = near.rstrip(" '\"(")[-1:]
    secret, harmless = [m.end() for m in SECRET_WORDS.finditer(near)], [m.end() for m in HARMLESS_WORDS.finditer(near)]
    path = _PATH.search(near)
    return [
        float(np.log(n)),
        changes,
        known / n,
        kinds.count("d") / n,
        len(set(lower)) / min(n, 36),
        float(all(c in "0123456789abcdef" for c in lower)),
        float(sum(c in "_-" for c in value) / n),
        float(bool(path) and "=" not in path.group()),
        float(bool(re.match(r"\.[a-z]\w{1,6}\b|/", after))),
        float(sign in ("=", ":") and bool(sign)),
        float(before[-1:] in ("'", '"') and bool(before)),
        1 / (1 + len(near) - secret[-1]) if secret else 0.0,
        1 / (1 + len(near) - harmless[-1]) if harmless else 0.0,
        float(bool(secret)),
        float(bool(harmless)),
        float(bool(KEY_FORMAT.search(value))),
        float(after[:1] == "@" and bool(_BEFORE_PASSWORD.search(near))),
    ]


def _named_values(block: Block) -> list[tuple[int, int]]:
    """Start and end of the values assigned to secret-like names, of passwords in addresses, web tokens and private keys."""
    out = []
    for low, high in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
        text = block.data[low:high].tobytes()
        out += [(low + m.start(), low + m.end()) for pattern in (_PRIVATE_KEY, _WEB_TOKEN) for m in pattern.finditer(text)]
        out += [(low + m.start(1), low + m.end(1)) for m in _IN_ADDRESS.finditer(text)]
        out += [(low + m.start(m.lastindex), low + m.end(m.lastindex)) for m in _ASSIGNED.finditer(text)]
    return out


class SecretFinder:
    """Finds the secrets in blocks of texts."""

    def __init__(self, dictionary: frozenset[str], findings: Sequence[Finding]) -> None:
        self._dictionary = dictionary
        rows = [describe(f.text[max(0, f.start - CONTEXT) : f.start], f.text[f.start : f.end], f.text[f.end : f.end + CONTEXT], dictionary) for f in findings]
        self._forest = RandomForest().fit(np.array(rows), np.array([f.is_secret for f in findings], dtype=float))

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document, start, end (in bytes of the block) and score of every candidate."""
        data = block.data
        starts, ends = block.runs(_KEY_BYTE[data])
        long = ends - starts >= LEAST_LENGTH
        starts, ends = starts[long], ends[long]
        digits = np.concatenate(([0], np.cumsum(_DIGIT[data], dtype=np.int64)))
        rises = np.concatenate(([0, 0], np.cumsum(_SMALL[data[:-1]] & _CAPITAL[data[1:]], dtype=np.int64)))
        # The first byte of a run has none of its own before it.
        mixed = (digits[ends] > digits[starts]) | (rises[ends] - rises[np.minimum(starts + 1, ends)] >= LEAST_CASE_CHANGES)
        starts, ends = starts[mixed], ends[mixed]
        # In "name=value" the value alone is the candidate.
        for i, (a, b) in enumerate(zip(starts, ends)):
            name = re.match(rb"[A-Za-z_-]+=(?=[^=])", data[a:b].tobytes())
            starts[i] += name.end() if name else 0
        long = ends - starts >= LEAST_LENGTH
        starts, ends = starts[long], ends[long]
        both = sorted({*zip(starts.tolist(), ends.tolist()), *_named_values(block)})
        starts, ends = np.array(both, dtype=np.int64).reshape(-1, 2).T
        owner = block.owner(starts)
        rows = []
        for own, a, b in zip(owner, starts, ends):
            low, high = max(block.offsets[own], a - CONTEXT), min(block.offsets[own + 1], b + CONTEXT)
            before, value, after = (data[x:y].tobytes().decode(errors="ignore") for x, y in ((low, a), (a, b), (b, high)))
            rows.append(describe(before, value, after, self._dictionary))
        return owner, starts, ends, self._forest.predict(np.array(rows))


def _secrets(finder: SecretFinder, block: Block, least_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The candidates that score high enough; those that overlap are one, with the highest score."""
    owner, starts, ends, scores = finder(block)
    hit = scores >= least_score
    owner, starts, ends, scores = owner[hit], starts[hit], ends[hit], scores[hit]
    if not len(owner):
        return owner, starts, ends, scores
    reach = np.maximum.accumulate(ends)
    first = np.flatnonzero(np.concatenate(([True], starts[1:] >= reach[:-1])))
    return owner[first], starts[first], np.maximum.reduceat(ends, first), np.maximum.reduceat(scores, first)


def _scan(finder: SecretFinder, least_score: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                owner, starts, ends, scores = _secrets(finder, block, least_score)
                characters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80, dtype=np.int64))) if len(owner) else np.zeros(1, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(owner + block.first)),
                        pa.array(characters[starts] - characters[block.offsets[owner]] if len(owner) else [], pa.int64()),
                        pa.array(characters[ends] - characters[starts] if len(owner) else [], pa.int64()),
                        pa.array([block.data[a:b].tobytes().decode() for a, b in zip(starts, ends)], pa.string()),
                        pa.array(scores, pa.float64()),
                    ],
                    names=["doc_id", "start", "length", "secret", "score"],
                )

    return run


def _redact(finder: SecretFinder, least_score: float, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            changed: dict[int, str] = {}
            for block in blocks(texts):
                owner, starts, ends, _ = _secrets(finder, block, least_score)
                for own in np.unique(owner):
                    mine = owner == own
                    cuts = [block.offsets[own], *np.column_stack((starts[mine], ends[mine])).ravel(), block.offsets[own + 1]]
                    kept = [block.data[a:b].tobytes().decode() for a, b in zip(cuts[::2], cuts[1::2])]
                    changed[block.first + int(own)] = MASK.join(kept)
            if changed:
                values = texts.to_pylist()
                for i, text in changed.items():
                    values[i] = text
                texts = pa.array(values, pa.string())
            yield pa.RecordBatch.from_arrays([texts if c == "text" else batch.column(c) for c in columns], names=columns)

    return run


def _finder(findings: Sequence[Finding] | None, tokenizer_dir: str | None) -> SecretFinder:
    return SecretFinder(read_dictionary(tokenizer_dir), example_findings() if findings is None else findings)


def find_secrets(documents: DataFrame, findings: Sequence[Finding] | None = None, least_score: float = LEAST_SCORE, tokenizer_dir: str | None = None) -> DataFrame:
    """The secrets in every whole text: doc_id, start (code points before it), length, secret and score (0 to 1).

    The forest is fitted on ``findings``, or on built-in examples.  A null or empty text has no secrets, and a
    repeated row has its own.  An empty table gives no rows; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan(_finder(findings, tokenizer_dir), least_score), "doc_id long, start long, length long, secret string, score double")


def redact_secrets(documents: DataFrame, findings: Sequence[Finding] | None = None, least_score: float = LEAST_SCORE, tokenizer_dir: str | None = None) -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by a mask; a null text stays null."""
    return documents.mapInArrow(_redact(_finder(findings, tokenizer_dir), least_score, documents.columns), documents.schema)
