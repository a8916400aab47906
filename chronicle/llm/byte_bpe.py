"""Byte-level BPE with a sentencepiece model that is written straight from a rank file.

Every token of the vocabulary becomes a piece, its bytes mapped to printable characters and its score the
negative rank, so sentencepiece merges the pair of lowest rank first, as the rank file asks.  The model
normalises nothing.  Texts are encoded pre-token by pre-token and decoded by the inverse mapping.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronicle.llm.pretokens import ChunkTable, byte_characters, chunks, split_pre_tokens, tokenizer_file

_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _chunk(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model of these ranks; the piece of rank r has id r + 1, as id 0 is the unknown piece."""
    characters = byte_characters()

    def piece(text: str, score: float, kind: int) -> bytes:
        return _chunk(1, _chunk(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind))

    ordered = sorted(ranks, key=ranks.__getitem__)
    if [ranks[token] for token in ordered] != list(range(len(ordered))):
        raise ValueError("ranks must run from 0 without gaps")
    pieces = [piece("<unk>", 0.0, _UNKNOWN)]
    pieces += [piece("".join(characters[b] for b in token), -float(rank), _NORMAL) for rank, token in enumerate(ordered)]
    trainer = _number(3, _BPE) + _number(4, len(pieces)) + _number(40, 0)
    trainer += b"".join(_varint(field << 3) + _varint((1 << 64) - 1) for field in (41, 42, 43))  # no <s>, </s> or padding: id -1
    normalizer = _chunk(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)  # no added, dropped or escaped spaces
    return b"".join(pieces) + _chunk(2, trainer) + _chunk(3, normalizer)


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = sorted(ranks, key=ranks.__getitem__)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(ranks))
        self._characters = {b: c for b, c in enumerate(byte_characters())}

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        """The ids of each pre-token; one that is itself a token is never split."""
        whole = [self._ranks.get(p.encode()) for p in pre_tokens]
        mapped = [p.encode().decode("latin-1").translate(self._characters) for p, rank in zip(pre_tokens, whole) if rank is None]
        merged = iter(self._model.encode(mapped, num_threads=1) if mapped else [])
        return [[i - 1 for i in next(merged)] if rank is None else [rank] for rank in whole]

    def encode_chunks(self, parts: list[str]) -> list[list[int]]:
        """The ids of each text, encoded pre-token by pre-token."""
        split = [split_pre_tokens(part) for part in parts]
        distinct = list({p for pre_tokens in split for p in pre_tokens})
        ids = dict(zip(distinct, self.encode_pre_tokens(distinct)))
        return [[i for p in pre_tokens for i in ids[p]] for pre_tokens in split]

    def encode(self, text: str) -> list[int]:
        return self.encode_chunks([text])[0]

    def decode(self, ids: list[int]) -> bytes:
        tokens = self._tokens
        return b"".join([tokens[i] for i in ids])


def _digests(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks)
        # By chunk: how many ids, the ids as text with a space before each, and the bytes they decode to.
        table = ChunkTable(lambda parts: [(len(ids), "".join([f" {i}" for i in ids]), bpe.decode(ids)) for ids in bpe.encode_chunks(parts)])
        for batch in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for text in batch.column("text"):
                encoded = table.look_up(chunks(text.as_py() or ""))
                counts.append(sum([e[0] for e in encoded]))
                ids_sha.append(hashlib.sha256("".join([e[1] for e in encoded])[1:].encode()).hexdigest())
                decoded_sha.append(hashlib.sha256(b"".join([e[2] for e in encoded])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def encode_digests(documents: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    ids_sha256 digests the decimal ids joined by one space, decoded_sha256 the decoded bytes, both as lowercase
    hex.  A null text counts as an empty one, which has no ids.  Special tokens in a text are ordinary text.
    Every input row gives one row, repeated ones too; other columns are ignored.
    """
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))  # about 50,000 entries, sent with the task
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_digests(ranks), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
