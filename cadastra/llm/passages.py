"""Passages that stand in several documents, found without comparing documents.

A window is a run of ``length`` units (bytes or words) of one document.  For
every window the question is whether the same window starts in a document with
a smaller id.  Sending all windows to each other would multiply the corpus, so
the work is narrowed down in steps that lose nothing:

1. Documents are packed into blocks, which keep their rows together.
2. The anchor of a window is the run of ``ANCHOR`` of its units with the
   smallest hash.  Equal windows have equal anchors, and neighbouring windows
   mostly share theirs.  Each block sends its distinct anchors; those that no
   other document has are settled.
3. For the others, the block sends segments: an anchor's neighbouring windows,
   equal segments only once.  Segments with the same anchor meet in one
   bucket, where a search names for each window the smallest id that has it.
4. The block reads the answers and marks the units to remove.

A hot anchor sends windows of its own, dealt by their content, so a passage
that a third of all documents share with different surroundings does not meet
in one bucket.  Copies meet as one segment per block.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.documents import settled, shuffle_partitions
from cadastra.llm.wordhash import ODD, mixed, powers, sequences, words_of
from cadastra.operators.pinning import pin

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: UTF-8 bytes in a block; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

#: Units of an anchor.
ANCHOR = 22

#: An anchor in more blocks than this is hot.
HOT_BLOCKS = 1_000

#: Sorts after every id; stands for a missing one.
NO_ID = np.iinfo(np.int64).max

#: Buckets for each shuffle partition.  Every block sends a row to almost every bucket, so few large blocks and few buckets
#: keep the number of rows down.
BUCKETS = 2


@dataclass
class Units:
    """Units of a block's texts: a number for each, the first unit of each text, and their bytes."""

    numbers: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def content(self, first: int, end: int) -> bytes:
        """The bytes from one unit up to another."""
        if self.starts is None:
            return self.data[first:end].tobytes()
        return self.data[self.starts[first]:self.ends[end - 1]].tobytes()


def byte_units(texts: list[bytes]) -> Units:
    data = np.frombuffer(b"".join(texts), np.uint8)
    return Units((data.astype(np.uint64) + np.uint64(1)) * ODD, np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64), data)


def word_units(texts: list[bytes]) -> Units:
    words = words_of(texts)
    return Units(words.hashes, words.offsets, words.data, words.starts, words.ends)


@dataclass
class Segments:
    """Neighbouring windows with one anchor: first window, number of windows, anchor and text number."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    texts: np.ndarray


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def all_segments(units: Units, length: int) -> Segments:
    """Every window of every text, in segments."""
    anchor = min(ANCHOR, length)
    n = len(units.numbers)
    if n < length:
        none = np.empty(0, np.int64)
        return Segments(none, none, none.astype(np.uint64), none)
    lowest = smallest_in_window(sequences(units.numbers, anchor), length - anchor + 1)
    change = np.ones(len(lowest), bool)
    change[1:] = lowest[1:] != lowest[:-1]
    edges = np.concatenate([units.offsets[:-1], np.maximum(units.offsets[1:] - length + 1, units.offsets[:-1])])
    change[edges[edges < len(lowest)]] = True
    starts = np.flatnonzero(change)
    counts = np.diff(np.append(starts, len(lowest)))
    texts = np.searchsorted(units.offsets, starts, "right") - 1
    inside = starts + length <= units.offsets[texts + 1]
    starts = starts[inside]
    return Segments(starts, counts[inside], mixed(lowest[starts]), texts[inside])


def anchor_names(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32 more bits of an anchor in one number; two anchors with one name only cost a comparison."""
    return ((anchors % np.uint64(buckets)) << np.uint64(32)) | (anchors >> np.uint64(32))


def in_groups(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal numbers in a sorted array."""
    if len(keys):
        edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        for first, end in zip(edges[:-1], edges[1:]):
            yield int(keys[first]), slice(int(first), int(end))


def squeeze(parts: tuple) -> bytes:
    """Arrays and lists in few bytes: most rows hold only some numbers, less than the header of a pickled array."""
    plain = [(p.dtype.char, p.tobytes()) if isinstance(p, np.ndarray) else p for p in parts]
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(plain, protocol=5))


def unsqueeze(data: bytes) -> list:
    plain = pickle.loads(zstandard.ZstdDecompressor().decompress(data))
    return [np.frombuffer(p[1], p[0]) if isinstance(p, tuple) else p for p in plain]


def pack(docs: DataFrame) -> DataFrame:
    """Rows in blocks: block, body (an Arrow batch).  Pinned, so a block keeps its rows when a task runs again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch["text"]], np.int64)
            edges = [0]
            held = 0
            for i, size in enumerate(sizes):
                if held and held + size > BLOCK_BYTES:
                    edges.append(i)
                    held = 0
                held += int(size) + 1
            for first, end in zip(edges, [*edges[1:], batch.num_rows]):
                part = pa.Table.from_batches([batch.slice(first, end - first)]).combine_chunks()
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                    writer.write_table(part)
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "body"])
                number += 1

    return pin(docs.mapInArrow(run, "block BIGINT, body BINARY"))


def opened(body: bytes) -> tuple[pa.Table, list[bytes], np.ndarray]:
    """Rows of a block, their texts as UTF-8 and their ids (a missing id after all others)."""
    rows = pa.ipc.open_stream(body).read_all()
    texts = [(t or "").encode("utf-8") for t in rows["text"].to_pylist()]
    return rows, texts, np.array([NO_ID if i is None else i for i in rows["doc_id"].to_pylist()], np.int64)


#: Finds, for segments that share anchors, the smallest id of every window: takes the contents, the number of
#: windows of each and the smallest id of each segment, and returns one id for each window, in order.
Search = Callable[[list[bytes], np.ndarray, np.ndarray, int], np.ndarray]


@dataclass
class Sent:
    """What a block asks about: its segments, the distinct segment that each is, and of each distinct one the
    first occurrence, the anchor's name and the smallest id."""

    segments: Segments
    kinds: np.ndarray
    first: np.ndarray
    names: np.ndarray
    least: np.ndarray


def sent_segments(units: Units, ids: np.ndarray, length: int, buckets: int, shared: np.ndarray, hot: np.ndarray) -> Sent:
    """The segments of a block whose anchors other documents have too, in order of bucket and hash."""
    found = all_segments(units, length)
    names = anchor_names(found.anchors, buckets)
    kept = np.isin(names, np.concatenate([shared, names_in_several(names, found.texts)]))
    found = Segments(found.starts[kept], found.counts[kept], found.anchors[kept], found.texts[kept])
    names = names[kept]
    burning = np.isin(names, hot)
    if burning.any():
        counts = np.where(burning, found.counts, 1)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        burning = np.repeat(burning, counts)
        found = Segments(np.repeat(found.starts, counts) + place, np.where(burning, 1, np.repeat(found.counts, counts)),
                         np.repeat(found.anchors, counts), np.repeat(found.texts, counts))
        names = np.repeat(names, counts)
    power, inverse = powers(len(units.numbers) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(units.numbers * power[:-1])])
    ends = found.starts + found.counts + length - 1
    hashes = mixed(mixed((sums[ends] - sums[found.starts]) * inverse[found.starts]) + found.counts.astype(np.uint64))
    names = np.where(burning, anchor_names(hashes, buckets), names)
    order = np.lexsort((ids[found.texts], hashes, names))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (names[order][1:] != names[order][:-1])
    kinds = np.empty(len(order), np.int64)
    kinds[order] = np.cumsum(new) - 1
    first = order[new]
    return Sent(found, kinds, first, names[first], ids[found.texts[first]])


def names_in_several(names: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Names that occur in more than one text of the block."""
    pairs = np.lexsort((texts, names))
    names, texts = names[pairs], texts[pairs]
    return np.unique(names[1:][(names[1:] == names[:-1]) & (texts[1:] != texts[:-1])])


def shared_anchors(blocks: DataFrame, read_units: Callable, length: int, buckets: int, hot_blocks: int) -> DataFrame:
    """For each block the names of its anchors that other blocks have too: block, shared (packed)."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch["block"].to_pylist(), batch["body"]):
                names = np.unique(anchor_names(all_segments(read_units(opened(body.as_py())[1]), length).anchors, buckets))
                groups = list(in_groups(names >> np.uint64(32)))
                low = names.astype(np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in groups], pa.int64()), pa.array([block] * len(groups), pa.int64()),
                                                  pa.array([low[part].tobytes() for _, part in groups], pa.binary())], ["bucket", "block", "anchors"])

    def answer(rows: pa.Table) -> pa.Table:
        lists = [np.frombuffer(a, np.uint32) for a in rows["anchors"].to_pylist()]
        values = np.concatenate(lists)
        order = np.argsort(values, kind="stable")
        ranked = values[order]
        edges = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1], [True]]))
        counts = np.empty(len(values), np.int64)
        counts[order] = np.repeat(np.diff(edges), np.diff(edges))
        upper = np.uint64(rows["bucket"][0].as_py()) << np.uint64(32)
        out, at = [], 0
        for block, own in zip(rows["block"].to_pylist(), lists):
            seen = counts[at:at + len(own)]
            at += len(own)
            if (seen > 1).any():
                names = own.astype(np.uint64) | upper
                out.append((block, squeeze((names[seen > 1], names[seen > hot_blocks]))))
        return pa.table({"block": pa.array([b for b, _ in out], pa.int64()), "shared": pa.array([s for _, s in out], pa.binary())})

    asked = blocks.mapInArrow(ask, "bucket BIGINT, block BIGINT, anchors BINARY")
    answered = asked.groupBy("bucket").applyInArrow(answer, "block BIGINT, shared BINARY")
    return answered.groupBy(F.col("block").alias("of")).agg(F.collect_list("shared").alias("shared"))


def least_ids(asked: DataFrame, search: Search, length: int) -> DataFrame:
    """Answers for the segments of each block and bucket: block, bucket, found (packed)."""
    def resolve(rows: pa.Table) -> pa.Table:
        parts = [unsqueeze(a) for a in rows["segments"].to_pylist()]
        names, counts, least = (np.concatenate([p[i] for p in parts]).astype(np.int64) for i in range(3))
        contents = [c for p in parts for c in p[3]]
        numbers: dict[tuple[int, bytes], int] = {}
        kinds = np.array([numbers.setdefault(key, len(numbers)) for key in zip(names.tolist(), contents)], np.int64)
        order = np.lexsort((least, kinds))
        first = order[np.flatnonzero(np.diff(kinds[order], prepend=-1))]
        # an anchor whose segments are all equal is settled; the windows of the others are searched
        anchors, members = np.unique(names[first], return_counts=True)
        several = members[np.searchsorted(anchors, names[first])] > 1
        runs: list[tuple[np.ndarray, np.ndarray]] = [(counts[i:i + 1], least[i:i + 1]) for i in first]
        searched = first[several]
        if len(searched):
            ids = search([contents[i] for i in searched], counts[searched], least[searched], length)
            ends = np.cumsum(counts[searched])
            for kind, begin, end in zip(np.flatnonzero(several), ends - counts[searched], ends):
                own = ids[begin:end]
                edges = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
                runs[kind] = (np.diff(edges), own[edges[:-1]])
        out, at = [], 0
        for part in parts:
            own = [runs[k] for k in kinds[at:at + len(part[0])]]
            at += len(part[0])
            out.append(squeeze((np.concatenate([r[0] for r in own]).astype(np.uint32), np.concatenate([r[1] for r in own]))))
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "found": pa.array(out, pa.binary())})

    return asked.groupBy("bucket").applyInArrow(resolve, "block BIGINT, bucket BIGINT, found BINARY")


#: Turns the rows of a block, its units and the mark of each unit (true: remove) into result rows.
Finish = Callable[[pa.Table, Units, np.ndarray], pa.RecordBatch]


def remove_repeats(docs: DataFrame, read_units: Callable, length: int, search: Search, finish: Finish, schema: str,
                   hot_blocks: int = HOT_BLOCKS) -> DataFrame:
    """Mark each unit covered by a window that also starts in a document with a smaller id, and ``finish`` the rows.

    Windows are judged on the input.  ``docs`` has doc_id, text and any other
    columns, which ``finish`` receives too.
    """
    buckets = BUCKETS * shuffle_partitions(docs.sparkSession)
    blocks = pack(docs)
    shared = settled(shared_anchors(blocks, read_units, length, buckets, hot_blocks))
    known = blocks.join(shared, F.col("block") == F.col("of"), "left").select("block", "body", "shared")

    def reopened(body: bytes, answers: list[bytes] | None) -> tuple[pa.Table, Units, np.ndarray, Sent]:
        rows, texts, ids = opened(body)
        units = read_units(texts)
        parts = [unsqueeze(a) for a in answers or []]
        names, hot = (np.concatenate([np.empty(0, np.uint64), *[p[i] for p in parts]]) for i in range(2))
        return rows, units, ids, sent_segments(units, ids, length, buckets, names, hot)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body, answers in zip(*[batch[c] for c in ("block", "body", "shared")]):
                _, units, _, sent = reopened(body.as_py(), answers.as_py())
                out = []
                for bucket, part in in_groups(sent.names >> np.uint64(32)):
                    chosen = sent.first[part]
                    starts, counts = sent.segments.starts[chosen], sent.segments.counts[chosen]
                    contents = [units.content(s, s + c + length - 1) for s, c in zip(starts.tolist(), counts.tolist())]
                    out.append((bucket, squeeze((sent.names[part].astype(np.uint32), counts.astype(np.uint32), sent.least[part], contents))))
                yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in out], pa.int64()), pa.array([block.as_py()] * len(out), pa.int64()),
                                                  pa.array([s for _, s in out], pa.binary())], ["bucket", "block", "segments"])

    asked = known.mapInArrow(ask, "bucket BIGINT, block BIGINT, segments BINARY")
    found = least_ids(asked, search, length).groupBy(F.col("block").alias("of_block")).agg(
        F.sort_array(F.collect_list(F.struct("bucket", "found"))).alias("found"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, answers, found in zip(*[batch[c] for c in ("body", "shared", "found")]):
                rows, units, ids, sent = reopened(body.as_py(), answers.as_py())
                removed = np.zeros(len(units.numbers), bool)
                if found.is_valid:
                    parts = [unsqueeze(f["found"]) for f in found.as_py()]
                    windows = np.repeat(np.concatenate([p[1] for p in parts]), np.concatenate([p[0] for p in parts]))
                    removed = covered_units(sent, windows, ids, length, len(removed))
                yield finish(rows, units, removed)

    return known.join(found, F.col("block") == F.col("of_block"), "left").select("body", "shared", "found").mapInArrow(mark, schema)


def covered_units(sent: Sent, windows: np.ndarray, ids: np.ndarray, length: int, n: int) -> np.ndarray:
    """Units covered by windows with a smaller id elsewhere; ``windows`` has that id for the windows of each distinct segment."""
    sizes = sent.segments.counts[sent.first]
    begins = np.cumsum(sizes) - sizes
    counts = sent.segments.counts
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    repeated = windows[np.repeat(begins[sent.kinds], counts) + place] < np.repeat(ids[sent.segments.texts], counts)
    starts = (np.repeat(sent.segments.starts, counts) + place)[repeated]
    steps = np.zeros(n + 1, np.int64)
    steps[starts] += 1
    np.subtract.at(steps, starts + length, 1)
    return np.cumsum(steps[:-1]) > 0
