"""Removing repeated word sequences with a compressed full-text index per shard.

A shard indexes the passages dealt to it (see ``passages``) as an FM-index:
the Burrows-Wheeler transform of their words, kept as a wavelet matrix of
packed bits.  Documents are streamed through it from their last word to the
first.  Each step extends the current match by one word to the left with two
rank queries; a match longer than the threshold is cut back to it.  So each
position learns its matching statistic, capped at the threshold, and where it
reaches the threshold, the smallest id that has this passage.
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
from cadastra.llm.passages import HOT_BLOCKS, Units, remove_repeats, word_units
from cadastra.llm.suffix_dedup import ranked
from cadastra.llm.wordhash import words_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 50

#: Windows streamed as one run; longer passages are streamed in several.
STREAMED = 64


class PackedBits:
    """Bits with constant-time counts of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))]).astype(np.uint32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word].astype(np.int64) + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FullTextIndex:
    """FM-index of numbered words; 0 ends a passage and never matches."""

    def __init__(self, text: np.ndarray, length: int):
        order, deep = suffix_order(text, length)
        last = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels: list[tuple[PackedBits, int]] = []
        for bit in reversed(range(int(text.max()).bit_length())):
            bits = (last >> bit) & 1
            self.levels.append((PackedBits(bits), int(len(bits) - bits.sum())))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        # first row of every group of suffixes that agree in ``length`` words, and the group of each row
        self.group_starts = np.append(np.flatnonzero(deep), len(text))
        self.order = order

    def occurrences(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each word stands in the transform before a row."""
        first = np.zeros_like(at)
        for level, (bits, zeros) in enumerate(self.levels):
            one = (words >> (len(self.levels) - 1 - level)) & 1 == 1
            ones_at, ones_first = bits.ones(at), bits.ones(first)
            at = np.where(one, zeros + ones_at, at - ones_at)
            first = np.where(one, zeros + ones_first, first - ones_first)
        return at - first

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the matches with one more word on their left."""
        return self.smaller[words] + self.occurrences(words, low), self.smaller[words] + self.occurrences(words, high)

    def group(self, row: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.group_starts, row, "right") - 1


def suffix_order(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each whether it differs from the one before within ``length`` words.

    Every passage end sorts as a word of its own, so no two suffixes agree beyond it.
    """
    ends = text == 0
    n = len(text)
    names = text + int(ends.sum())
    names[ends] = np.arange(ends.sum())
    ranks, repeated = ranked(names.astype(np.uint64))
    size, within = 1, None
    while True:
        if within is None and 2 * size >= length:
            within, _ = ranked(ranks, np.append(ranks, np.zeros(length, np.int64))[length - size:length - size + n])
        if not repeated.any():
            break
        ranks, repeated = ranked(ranks, np.append(ranks[size:], np.zeros(min(size, n), np.int64)))
        size *= 2
    if within is None:
        within = ranks
    order = np.argsort(ranks)
    deep = np.ones(n, bool)
    deep[1:] = within[order][1:] != within[order][:-1]
    return order, deep


def stream_passages(contents: list[bytes], counts: np.ndarray, least: np.ndarray, length: int) -> np.ndarray:
    """Smallest id for every window of the segments, from an index of all of them."""
    words = words_of(contents)
    _, numbers = np.unique(words.hashes, return_inverse=True)
    sizes = np.diff(words.offsets)
    text = np.zeros(len(numbers) + len(contents), np.int64)
    text[np.arange(len(numbers)) + np.repeat(np.arange(len(contents)), sizes)] = numbers + 1
    begins = words.offsets[:-1] + np.arange(len(contents))
    index = FullTextIndex(text, length)
    owner = np.repeat(least, sizes + 1)[index.order]
    smallest = np.minimum.reduceat(owner, index.group_starts[:-1])

    # runs of at most STREAMED windows: first word, windows, and where their answers go
    pieces = -(-counts // STREAMED)
    inside = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STREAMED
    first = np.repeat(begins, pieces) + inside
    windows = np.minimum(np.repeat(counts, pieces) - inside, STREAMED)
    answers = np.repeat(np.cumsum(counts) - counts, pieces) + inside
    ids = np.empty(counts.sum(), np.int64)
    low, high = np.zeros(len(first), np.int64), np.full(len(first), len(text), np.int64)
    for step in range(1, STREAMED + length):
        place = windows + length - 1 - step
        live = np.flatnonzero(place >= 0)
        if not len(live):
            break
        low[live], high[live] = index.extend(text[first[live] + place[live]], low[live], high[live])
        if step >= length:
            group = index.group(low[live])
            ids[answers[live] + place[live]] = smallest[group]
            low[live], high[live] = index.group_starts[group], index.group_starts[group + 1]
    return ids


def word_digest(rows: pa.Table, units: Units, removed: np.ndarray) -> pa.RecordBatch:
    data, starts, ends = units.data.tobytes(), units.starts.tolist(), units.ends.tolist()
    n_removed, digests = [], []
    for first, end in zip(units.offsets[:-1], units.offsets[1:]):
        gone = removed[first:end]
        n_removed.append(int(gone.sum()))
        kept = b" ".join([data[starts[i]:ends[i]] for i in (np.flatnonzero(~gone) + first).tolist()])
        digests.append(hashlib.sha256(kept).hexdigest())
    return pa.RecordBatch.from_arrays([rows["doc_id"].combine_chunks(), pa.array(np.diff(units.offsets), pa.int64()), pa.array(n_removed, pa.int64()),
                                       pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeated_word_digests(docs: DataFrame, length: int = LENGTH, hot_blocks: int = HOT_BLOCKS) -> DataFrame:
    """What is left of each text without repeated passages: doc_id, n_words, n_removed, kept_sha256.

    A word goes if a run of ``length`` words covers it that also starts in a
    document with a smaller id.  A null text has no words.  Every row gives
    one row; rows that share an id do not remove each other's text, and a
    row without id comes after all others.  Only doc_id and text are read;
    other columns may have any name.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return remove_repeats(texts, word_units, length, stream_passages, word_digest,
                          "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, kept_sha256 STRING", hot_blocks)


def repeated_word_report(spark: SparkSession, area: str) -> DataFrame:
    """Documents without the passages of 50 words that an earlier document has."""
    return repeated_word_digests(read_documents(spark, area))
