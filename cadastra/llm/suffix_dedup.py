"""Removing repeated byte strings by ranks of prefixes that double in length.

Every position of a text has the rank of the bytes that start there.  Ranks of
8 bytes are read off the bytes; the pair (rank here, rank 8 bytes further on)
gives the rank of 16 bytes, and so on at growing offsets, until the threshold
length.  A position whose rank is unique cannot repeat and leaves the sort.

Spark deals the positions by content (see ``passages``), so that all positions
that can be equal meet in one task, and the pairs are sorted there.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.documents import read_documents
from cadastra.llm.passages import HOT_BLOCKS, Units, byte_units, remove_repeats

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 50


def ranked(first: np.ndarray, second: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ranks from 0 of numbers or of pairs of ranks, and which of them are not unique."""
    keys = first if second is None else (first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    alone = new & np.append(new[1:], True)
    ranks, repeated = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    ranks[order], repeated[order] = np.cumsum(new) - 1, ~alone
    return ranks, repeated


def double_prefixes(contents: list[bytes], counts: np.ndarray, least: np.ndarray, length: int) -> np.ndarray:
    """Smallest id for every window of the segments, by prefix doubling up to ``length`` bytes."""
    data = np.frombuffer(b"".join(contents) + bytes(8), np.uint8)
    n = len(data) - 8
    packed = np.zeros(n, np.uint64)
    for i in range(8):
        packed = (packed << np.uint64(8)) | data[i:n + i]
    sizes = counts + length - 1
    windows = np.repeat(np.cumsum(sizes) - sizes, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    ids = np.repeat(least, counts)
    size = min(8, length)
    if length < 8:
        packed >>= np.uint64(8 * (8 - length))  # a short threshold needs no pairs
    ranks, _ = ranked(packed)
    live = np.arange(len(windows))
    while size < length:
        step = min(size, length - size)
        # later rounds look at the ranks of positions up to ``reach`` behind the start of a window
        reach = length - size - step + 1
        steps = np.bincount(windows[live], minlength=n + 1) - np.bincount(windows[live] + reach, minlength=n + 1)
        places = np.flatnonzero(np.cumsum(steps[:n]) > 0)
        paired, again = ranked(ranks[places], ranks[places + step])
        ranks, repeated = np.zeros(n, np.int64), np.zeros(n, bool)
        ranks[places], repeated[places] = paired, again
        live = live[repeated[windows[live]]]
        size += step
    if len(live):
        own = ranks[windows[live]]
        order = np.lexsort((ids[live], own))
        own = own[order]
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        ids[live[order]] = np.repeat(ids[live[order[first]]], np.diff(np.append(first, len(own))))
    return ids


def byte_digest(rows: pa.Table, units: Units, removed: np.ndarray) -> pa.RecordBatch:
    n_removed, spans, digests = [], [], []
    for first, end in zip(units.offsets[:-1], units.offsets[1:]):
        gone = removed[first:end]
        n_removed.append(int(gone.sum()))
        spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
        digests.append(hashlib.sha256(units.data[first:end][~gone].tobytes()).hexdigest())
    return pa.RecordBatch.from_arrays(
        [rows["doc_id"].combine_chunks(), pa.array(np.diff(units.offsets), pa.int64()), pa.array(n_removed, pa.int64()), pa.array(spans, pa.int64()),
         pa.array(digests, pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_byte_digests(docs: DataFrame, length: int = LENGTH, hot_blocks: int = HOT_BLOCKS) -> DataFrame:
    """What is left of each text without repeated strings: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    A byte goes if a string of ``length`` bytes covers it that also starts in
    a document with a smaller id.  A null text counts as empty.  Every row
    gives one row; rows that share an id do not remove each other's text,
    and a row without id comes after all others.  Only doc_id and text are
    read; other columns may have any name.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return remove_repeats(texts, byte_units, length, double_prefixes, byte_digest,
                          "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept_sha256 STRING", hot_blocks)


def shortened_texts(rows: pa.Table, units: Units, removed: np.ndarray) -> pa.RecordBatch:
    # a character stays unless all its bytes go, so the text remains valid
    begins = np.flatnonzero((units.data & 0xC0) != 0x80)
    if len(begins):
        removed = np.repeat(np.logical_and.reduceat(removed, begins), np.diff(np.append(begins, len(removed))))
    kept = [units.data[first:end][~removed[first:end]].tobytes().decode("utf-8") for first, end in zip(units.offsets[:-1], units.offsets[1:])]
    texts = pa.array([text if old.is_valid else None for text, old in zip(kept, rows["text"])], pa.string())
    whole = rows.set_column(rows.column_names.index("text"), "text", texts)
    return whole.combine_chunks().to_batches()[0] if rows.num_rows else pa.RecordBatch.from_pylist([], schema=whole.schema)


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH, hot_blocks: int = HOT_BLOCKS) -> DataFrame:
    """``docs`` with repeated strings cut out of the texts; all rows and other columns stay as they are."""
    return remove_repeats(docs, byte_units, length, double_prefixes, shortened_texts, docs.schema, hot_blocks)


def repeated_byte_report(spark: SparkSession, area: str) -> DataFrame:
    """Documents without the strings of 50 bytes that an earlier document has."""
    return repeated_byte_digests(read_documents(spark, area))
