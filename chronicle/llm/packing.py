"""Packing of tokenised documents into training sequences of fixed length.

Packing happens online and in bounded space.  Every task keeps a fixed number of windows open, puts each
piece into the window that it fills best, and closes the fullest one when the piece fits nowhere.  The
windows still open when the tasks end are merged with each other afterwards.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronicle.llm.pretokens import PATTERN, ChunkTable, byte_characters, chunks, tokenizer_file
from chronicle.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
#: Left-over windows that one task merges.
MERGE_WINDOWS = 8192
#: The id that ends every document.
END_ID = 1

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, window long, offset long, is_open boolean"


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE in a tokenizer's JSON file, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


class Tokenizer:
    """Whole texts to little-endian 32-bit ids."""

    def __init__(self, vocabulary: dict[bytes, int]) -> None:
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self._table = ChunkTable(self._encode)

    def _encode(self, parts: list[str]) -> list[bytes]:
        encode = self._encoding.encode_ordinary
        return [np.array(encode(part), dtype="<u4").tobytes() for part in parts]

    def __call__(self, text: str) -> bytes:
        return b"".join(self._table.look_up(chunks(text)))


class OpenWindows:
    """A bounded number of windows that still have room, each with its number and the tokens in it."""

    def __init__(self, capacity: int, most: int) -> None:
        self._capacity, self._most, self._by_use, self._next = capacity, most, [], 0

    def new(self) -> int:
        self._next += 1
        return self._next - 1

    def place(self, length: int) -> tuple[int, int]:
        """The window and the offset for a piece: the fullest window it fits in, or a new one."""
        at = bisect_left(self._by_use, (self._capacity - length + 1, -1)) - 1
        if at >= 0:
            used, window = self._by_use.pop(at)
        else:
            if len(self._by_use) >= self._most:
                self._by_use.pop()  # the fullest is closed
            used, window = 0, self.new()
        if used + length < self._capacity:
            insort(self._by_use, (used + length, window))
        return window, used

    @property
    def left(self) -> list[int]:
        return [window for _, window in self._by_use]


def _pack(vocabulary: dict[bytes, int], capacity: int, open_windows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, windows = Tokenizer(vocabulary), OpenWindows(capacity, open_windows)
        first = TaskContext.get().partitionId() << 32
        end = np.array([END_ID], dtype="<u4").tobytes()
        waiting: list[tuple] = []  # pieces whose windows may still be open

        def rows(pieces: list[tuple], is_open: bool) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [[]] * 7
            arrays = [pa.array(column, pa.int64()) for column in columns]
            return pa.RecordBatch.from_arrays([*arrays, pa.array([is_open] * len(pieces), pa.bool_())], names=[c.split()[0] for c in _PIECES.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(tokenize(text.as_py() or "") + end)
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    window, offset = (windows.new(), 0) if length == capacity else windows.place(length)
                    waiting.append((doc_id, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), total, first + window, offset))
            still = {first + w for w in windows.left}
            yield rows([p for p in waiting if p[5] not in still], False)
            waiting = [p for p in waiting if p[5] in still]
        yield rows(waiting, True)

    return run


def _merge(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [pair for b in batches for pair in zip(b.column("used").to_pylist(), b.column("window").to_pylist())]
        merged, firsts = OpenWindows(capacity, len(found)), {}
        out = []
        for used, window in sorted(found, reverse=True):
            number, base = merged.place(used)
            out.append((window, firsts.setdefault(number, window), base))
        columns = list(zip(*out)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["window", "sequence_id", "base"])

    return run


def pack_documents(
    documents: DataFrame, capacity: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where every token of every document goes, one row per piece of a document.

    A document is its token ids and one end id.  Longer ones are cut into whole sequences and a rest; shorter
    ones stay in one piece.  Returns doc_id, start (its document's ids before it), length, ids_crc32 (of the
    piece's little-endian 32-bit ids), doc_tokens, sequence_id and offset.  Offsets run without gaps from 0 in
    each sequence, and sequence ids are unique but not consecutive.  A null text counts as an empty one, which
    is its end id alone.  Repeated rows and ids are packed as often as they occur; an empty table gives no
    rows; other columns are ignored.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    vocabulary = read_vocabulary(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))  # about 50,000 entries, sent with the task
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # The pieces, without their ids, are kept: every later step must see the same windows.
    pieces = rows.mapInArrow(_pack(vocabulary, capacity, open_windows), _PIECES).checkpoint()
    left = pieces.where("is_open").groupBy("window").agg(F.sum("length").alias("used"))
    tasks = -(-pieces.where("is_open").select("window").distinct().count() // MERGE_WINDOWS)
    merged = left.repartition(max(1, tasks), "window").mapInArrow(_merge(capacity), "window long, sequence_id long, base long")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    closed = pieces.where("NOT is_open").select(*columns, F.col("window").alias("sequence_id"), "offset")
    return closed.unionByName(pieces.where("is_open").join(merged, "window").select(*columns, "sequence_id", (F.col("offset") + F.col("base")).alias("offset")))
