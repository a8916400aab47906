"""Removal of long passages that occur earlier in a corpus, byte by byte and exactly.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier.  Suffix sorting a whole corpus is
out of reach, so the strings are dealt out first.  Among the short substrings of a string, the one of lowest
hash is its anchor.  Equal strings have equal anchors, and the strings at successive places mostly share
one: they form a run.  Runs whose whole bytes recur need no closer look.  The first copies of different runs
with one anchor are compared through the Burrows-Wheeler transform of their bytes, which shows the strings
that they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronicle.llm.repeats import repeat_classes
from chronicle.llm.textbytes import Block, RangeHash, blocks, free_memory, mix
from chronicle.session import ensure_checkpoint_dir

#: Bytes of a string, and of an anchor in it.
LENGTH, ANCHOR = 100, 24
#: Bytes that are suffix sorted together.
SORTED_BYTES = 1 << 19
#: Runs of one anchor that a task compares; the strings of more frequent anchors are compared across tasks.
ANCHOR_RUNS = 20_000

_ANCHORS = LENGTH - ANCHOR + 1
_TIE_BITS = np.uint64(20)

# A place is one number: the start, and 7 bits for how many more strings the run has.
_START_SHIFT = 7
_NO_ID = 2**63 - 1


def anchor_runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and anchor hash of each run of strings with one anchor."""
    data, offsets = block.data, block.offsets
    none = np.zeros(0, dtype=np.int64)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return none, none, none.astype(np.uint64)
    hashes = block.hashes.windows(ANCHOR)
    # Of equal anchors the last one counts.
    ties = (1 << int(_TIE_BITS)) - 1
    lowest = (hashes & ~np.uint64(ties)) | (ties - (np.arange(len(hashes)) & ties)).astype(np.uint64)
    reach = 1
    while reach * 2 <= _ANCHORS:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    lowest = np.minimum(lowest[:n], lowest[_ANCHORS - reach : _ANCHORS - reach + n])
    inside = np.zeros(len(data) + 1, dtype=np.int32)  # strings end with their document
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside)[:n] > 0
    new = inside.copy()
    new[1:] &= (lowest[1:] != lowest[:-1]) | ~inside[:-1]
    heads = offsets[:-1][long]
    new[heads] = True
    starts = np.flatnonzero(new)
    through = np.concatenate(([0], np.cumsum(inside)))
    count = np.diff(through[starts], append=through[-1])
    anchor = starts + ((ties - (lowest[starts] & np.uint64(ties)).astype(np.int64) - starts) & ties)
    return starts, count, hashes[anchor]


_RUNS = "anchor long, content long, id long, tag long, place long, cut_end long"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs; those that recur inside a batch come as cuts already, which spares the frequent ones the shuffle."""
    for batch in batches:
        free_memory()
        batch = batch.sort_by([("id", "ascending"), ("tag", "ascending")])
        ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
        new = np.concatenate(([True], (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])))[: len(ids)]
        batch, ids, tags = batch.filter(pa.array(new)), ids[new], tags[new]  # rows that repeat a document add nothing
        parts = []
        for block in blocks(batch.column("text")):
            starts, count, anchors = anchor_runs(block)
            owner = block.owner(starts)
            content = block.hashes(starts, starts + count + (LENGTH - 1))
            parts.append((anchors, content, owner + block.first, starts - block.offsets[owner], count))
        if not parts:
            continue
        anchors, content, owner, starts, count = (np.concatenate(c) for c in zip(*parts))
        # Rows are in order of id and place, so a stable sort leaves the first copy in front.
        both = mix(anchors + mix(content))
        order = np.argsort(both, kind="stable")
        again = np.zeros(len(both), dtype=bool)
        again[order[1:]] = both[order[1:]] == both[order[:-1]]
        yield _run_rows(ids, tags, owner[~again], starts[~again], count[~again], anchors[~again], content[~again])
        owner, first, last = _joined(owner[again], starts[again], starts[again] + count[again])
        spread = mix(owner.astype(np.uint64) + np.uint64(1) + mix(ids[owner].view(np.uint64)))
        yield _run_rows(ids, tags, owner, first, np.ones(len(owner), dtype=np.int64), spread, None, last + (LENGTH - 1))


def _run_rows(ids, tags, owner, starts, count, anchors, content, cut_end=None) -> pa.RecordBatch:
    place = (starts << _START_SHIFT) | (count - 1)
    nothing = pa.nulls(len(owner), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(anchors.view(np.int64)), nothing if content is None else pa.array(content.view(np.int64)), pa.array(ids[owner]), pa.array(tags[owner]), pa.array(place), nothing if cut_end is None else pa.array(cut_end)],
        names=[c.split()[0] for c in _RUNS.split(", ")],
    )


def _joined(owner: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges that follow each other without a gap, made one; they are in order of owner and place."""
    if not len(owner):
        return owner, first, last
    new = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (first[1:] != last[:-1]))))
    return owner[new], first[new], last[np.append(new[1:] - 1, len(owner) - 1)]


_PASSAGES = "anchor long, part long, is_split boolean, id long, tag long, place long, passage binary"


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted runs of each text."""
    for batch in batches:
        out = []
        for text, own_id, tag, runs in zip(batch.column("text"), batch.column("id").to_pylist(), batch.column("tag").to_pylist(), batch.column("runs").to_pylist()):
            data = (text.as_py() or "").encode()
            for run in runs:
                start = run["place"] >> _START_SHIFT
                out.append((run["anchor"], run["part"], run["is_split"], own_id, tag, run["place"], data[start : start + (run["place"] & 127) + LENGTH]))
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = list(zip(*out)) or [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in _PASSAGES.split(", ")])


_CUTS = "id long, tag long, start long, cut_end long, string long"


def _shared_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts for the strings that occur earlier in another run of the same anchor.

    The remaining strings of anchors that are split over tasks follow with their hash, one by one.
    """
    waiting, size, group = [], 0, None
    for batch in batches:
        free_memory()
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "part", "id", "tag", "place", "passage", "is_split"))):
            if row[:2] != group and size >= SORTED_BYTES:
                yield _compare_runs(waiting)
                waiting, size = [], 0
            group = row[:2]
            waiting.append(row[2:])
            size += len(row[5]) + 1
    if waiting:
        yield _compare_runs(waiting)


def _compare_runs(runs: list[tuple[int, int, int, bytes, bool]]) -> pa.RecordBatch:
    runs.sort(key=lambda r: r[:3])
    ids, tags, place = (np.array([r[i] for r in runs]) for i in range(3))
    text = np.frombuffer(b"\0".join([r[3] for r in runs]) + b"\0", dtype=np.uint8)
    ends = np.cumsum([len(r[3]) + 1 for r in runs])
    begins = np.concatenate(([0], ends[:-1]))
    order, classes = repeat_classes(text, LENGTH)
    class_of = np.zeros(len(order), dtype=np.int64)
    class_of[order] = classes
    # All places at which a string of a run starts, in the order of the corpus.
    count = (place & 127) + 1
    owner = np.repeat(np.arange(len(runs)), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = begins[owner] + within
    earliest = np.zeros(len(at), dtype=bool)
    earliest[np.unique(class_of[at], return_index=True)[1]] = True
    start = (place >> _START_SHIFT)[owner] + within
    own, first, last = _joined(owner[~earliest], start[~earliest], start[~earliest] + 1)
    open_ = earliest & np.array([r[4] for r in runs])[owner]
    strings = RangeHash(text)(at[open_], at[open_] + LENGTH).view(np.int64) if open_.any() else np.zeros(0, dtype=np.int64)
    owners = np.concatenate((own, owner[open_]))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids[owners]),
            pa.array(tags[owners]),
            pa.array(np.concatenate((first, start[open_]))),
            pa.array(np.concatenate((last + (LENGTH - 1), start[open_] + LENGTH))),
            pa.concat_arrays([pa.nulls(len(own), pa.int64()), pa.array(strings)]),
        ],
        names=[c.split()[0] for c in _CUTS.split(", ")],
    )


def _identified(documents: DataFrame, *columns: Column) -> DataFrame:
    """Rows with an id to sort by, those without one last, and a tag that tells texts with one id apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(text).alias("tag"), text.alias("text"), *columns
    )


def _with_cuts(texts: DataFrame) -> DataFrame:
    """The rows of ``_identified`` with their cuts.

    The search takes whole rows as well, though it needs only their texts, so that both joins share one shuffle.
    """
    return texts.join(earlier_passages(texts), ["id", "tag"], "left")


def earlier_passages(texts: DataFrame) -> DataFrame:
    """What to cut from each text of ``_identified``: id, tag and cuts, an array of (start, cut_end) in bytes that may overlap."""
    ensure_checkpoint_dir(texts.sparkSession)
    runs = texts.select("id", "tag", "text").mapInArrow(_runs, _RUNS).repartition("anchor")
    copies, same_anchor = Window.partitionBy("anchor", "content").orderBy("id", "tag", "place"), Window.partitionBy("anchor")
    runs = runs.withColumn("copy", F.rank().over(copies)).withColumn("contested", F.min("content").over(same_anchor) != F.max("content").over(same_anchor))
    runs = runs.withColumn("parts", F.ceil(F.count("*").over(same_anchor) / ANCHOR_RUNS))
    # A run that is alone with its anchor has no repeated string; the others are few, and needed twice.
    runs = runs.where("cut_end IS NOT NULL OR copy > 1 OR contested").checkpoint()

    start = F.shiftright("place", _START_SHIFT)
    whole_end = start + F.col("place").bitwiseAND(F.lit(127)) + LENGTH
    whole = runs.where("cut_end IS NOT NULL OR copy > 1").select("id", "tag", start.alias("start"), F.coalesce("cut_end", whole_end).alias("cut_end"))

    wanted = runs.where("cut_end IS NULL AND copy = 1 AND contested")
    run = F.struct("anchor", F.pmod("content", "parts").alias("part"), (F.col("parts") > 1).alias("is_split"), "place")
    wanted = wanted.groupBy("id", "tag").agg(F.collect_set(run).alias("runs"))  # no more than a text has
    passages = texts.join(wanted, ["id", "tag"]).mapInArrow(_passages, _PASSAGES)
    shared = passages.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(_shared_strings, _CUTS)
    # Strings left over from split anchors are settled by hash; every other row is a cut already.
    key = F.coalesce("string", F.xxhash64("id", "tag", "start"))
    shared = shared.withColumn("copy", F.rank().over(Window.partitionBy(key).orderBy("id", "tag", "start"))).where("string IS NULL OR copy > 1")
    return whole.unionByName(shared.select("id", "tag", "start", "cut_end")).groupBy("id", "tag").agg(F.collect_set(F.struct("start", "cut_end")).alias("cuts"))


def _merged(cuts: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching cuts as maximal ranges."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((c["start"], c["cut_end"]) for c in cuts or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _keep(data: bytes, cuts: list[tuple[int, int]]) -> bytes:
    edges = [0, *(e for cut in cuts for e in cut), len(data)]
    return b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, cuts in zip(batch.column("text"), batch.column("cuts").to_pylist()):
            data, cuts = text.as_py().encode(), _merged(cuts)
            rows.append((len(data), sum(b - a for a, b in cuts), len(cuts), hashlib.sha256(_keep(data, cuts)).hexdigest()))
        columns = list(zip(*rows)) or [[]] * 4
        arrays = [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _whole_characters(data: bytes, cut: tuple[int, int]) -> tuple[int, int]:
    """The cut without characters that it covers in part."""
    start, end = cut
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _shorten(columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.column("rest")
            others = iter(rest.flatten())
            had_text = next(others).to_pylist()
            texts = batch.column("text").to_pylist()
            for i, cuts in enumerate(batch.column("cuts").to_pylist()):
                if not had_text[i]:
                    texts[i] = None
                elif cuts:
                    data = texts[i].encode()
                    texts[i] = _keep(data, [_whole_characters(data, cut) for cut in _merged(cuts)]).decode()
            free_memory()
            shortened = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([shortened if c == "text" else next(others) for c in columns], names=columns)

    return run


def repeated_byte_digests(documents: DataFrame) -> DataFrame:
    """What is left of every text: doc_id, n_bytes, n_removed, n_spans and kept_sha256 of the remaining bytes.

    A byte is removed if a string of LENGTH bytes that covers it also starts in a document of smaller id, or
    earlier in the same one.  Strings are judged on the input.  A null text counts as an empty one.  Rows without
    an id come after all others.  Rows that repeat both id and text are one document and get the same result;
    other texts of that id count as documents of their own.  An empty table gives no rows; other columns are
    ignored.
    """
    found = _with_cuts(_identified(documents))
    found = found.select(F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), "text", "cuts")
    return found.mapInArrow(_digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_earlier_passages(documents: DataFrame) -> DataFrame:
    """The same rows and columns with repeated passages cut from ``text``; characters cut in part stay whole."""
    rest = F.struct(F.col("text").isNotNull(), *(c for c in documents.columns if c != "text")).alias("rest")
    found = _with_cuts(_identified(documents, rest)).select("text", "rest", "cuts")
    return found.mapInArrow(_shorten(documents.columns), documents.schema)
