"""Ranked lexical search: the best documents of a corpus for each of many texts.

A document scores by the terms that it shares with an item: rare terms weigh
more, a repeated term adds ever less, and long documents need more repeats.
Scores are whole numbers, so they are the same however the work is split.

Every task goes through its documents in shards of bounded size.  A shard has
a posting list for each term, its documents in order of length, and over each
list a sparse table that finds the largest score of any range at once.  The sum
of these over an item's terms is a limit for all documents of an interval.  The
search takes the intervals with the highest limits first, scores the document
with the largest single term score in each, and goes on with the two intervals
beside it, until no limit reaches the scores already found.  What earlier
shards of the task have found counts too.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm.documents import read_documents, settled

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Documents that are returned for an item, at most.
BEST = 50

#: A term is a run of letters and digits; every character beyond ASCII counts as a letter.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Percentage of a document's length that counts against it.
LENGTH_PART = 50

#: Terms of all items that are searched for together; more items go through the corpus in several turns.
TURN_TERMS = 500_000

#: Postings in a shard, intervals that are split at a time, and bytes of a text that are counted at a time.
SHARD_POSTINGS = 1_000_000
SPLITS = 256
PIECE = 1 << 20

_SPACED = bytes((c + 32 if 65 <= c <= 90 else c) if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def term_counts(text: str | None) -> Counter:
    """How often each term occurs in ``text``, as bytes; A-Z are lower-cased."""
    data, counts, first = (text or "").encode("utf-8").translate(_SPACED), Counter(), 0
    while first < len(data):
        end = data.find(b" ", first + PIECE)
        end = len(data) if end < 0 else end
        counts.update(data[first:end].split(b" "))
        first = end
    counts.pop(b"", None)
    return counts


def item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """Distinct terms of each item: item, term."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    terms = F.regexp_extract_all(F.translate(F.col(text).cast("string"), upper, lower), F.lit(TERM), F.lit(0))
    return items.select(F.col(key).alias("item"), F.explode(terms).alias("term")).distinct()


def counted_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms of the whole text, and the wanted terms in it with their counts, for documents with terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                if counts := term_counts(text.as_py()):
                    shared = counts.keys() & numbers.keys()
                    rows.append((doc.as_py(), counts.total(), [numbers[t] for t in shared], [counts[t] for t in shared]))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())))],
                                             ["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(run, "doc_id BIGINT, n_terms BIGINT, terms ARRAY<INT>, counts ARRAY<BIGINT>")


class Shard:
    """Posting lists of some documents, one after another, and a sparse table of their largest scores."""

    def __init__(self, docs: np.ndarray, malus: np.ndarray, owners: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        """``owners``, ``terms`` and ``counts`` describe one posting each; ``malus`` is a document's length term."""
        order = np.argsort(malus, kind="stable")
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        self.docs, self.width = docs[order], len(docs)
        keys = terms.astype(np.int64) * self.width + places[owners]
        sorting = np.argsort(keys)
        self.keys = keys[sorting]
        self.scores = (weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * malus[owners])))[sorting]
        self.starts = np.searchsorted(self.keys, np.arange(len(weights) + 1) * self.width)
        self.peaks = [np.arange(len(self.keys), dtype=np.int32)]
        longest, half = int(np.diff(self.starts).max(initial=0)), 1
        while 2 * half <= longest:
            left, right = self.peaks[-1][:-half], self.peaks[-1][half:]
            self.peaks.append(np.where(self.scores[left] >= self.scores[right], left, right))
            half *= 2
        # all levels in one array, so that ranges of different lengths are looked up together
        self.levels = np.concatenate([[0], np.cumsum([len(level) for level in self.peaks])])[:-1]
        self.peaks = np.concatenate(self.peaks)

    def limits(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest possible score of intervals, and the posting with the largest score in each.

        Row i of ``low`` and ``high`` bounds interval i in the posting list of each term.
        """
        some = high > low
        level = np.frexp(np.where(some, high - low, 1))[1] - 1
        base = self.levels[level]
        left = self.peaks[np.where(some, base + low, 0)]
        right = self.peaks[np.where(some, base + high - (1 << level), 0)]
        a, b = self.scores[left], self.scores[right]
        largest = np.where(some, np.maximum(a, b), 0)
        term = largest.argmax(1)
        rows = np.arange(len(low))
        return largest.sum(1), np.where(a >= b, left, right)[rows, term]

    def search(self, terms: np.ndarray, known: np.ndarray, best: int) -> np.ndarray:
        """The ``best`` highest of ``known`` and of this shard's documents: rows (score, doc_id)."""
        terms = terms[self.starts[terms] < self.starts[terms + 1]]
        if not len(terms):
            return known
        low, high = self.starts[terms][None, :], self.starts[terms + 1][None, :]
        limit, peak = self.limits(low, high)
        least = known[-1, 0] if len(known) >= best else 1
        while True:
            open_ = limit >= least
            low, high, limit, peak = low[open_], high[open_], limit[open_], peak[open_]
            if not len(limit):
                return known
            chosen = np.arange(len(limit)) if len(limit) <= SPLITS else np.argpartition(-limit, SPLITS)[:SPLITS]
            doc = self.keys[peak[chosen]] % self.width
            wanted = terms * self.width + doc[:, None]
            at = np.searchsorted(self.keys, wanted)
            found = (at < high[chosen]) & (self.keys[np.minimum(at, len(self.keys) - 1)] == wanted)
            score = np.where(found, self.scores[np.minimum(at, len(self.keys) - 1)], 0).sum(1)
            good = score >= least
            known = np.concatenate([known, np.stack([score[good], self.docs[doc[good]]], axis=1)])
            known = known[np.lexsort((known[:, 1], -known[:, 0]))[:best]]
            least = known[-1, 0] if len(known) >= best else 1
            new_low, new_high = np.concatenate([low[chosen], at + found]), np.concatenate([at, high[chosen]])
            new_limit, new_peak = self.limits(new_low, new_high)
            rest = np.ones(len(limit), bool)
            rest[chosen] = False
            low, high = np.concatenate([low[rest], new_low]), np.concatenate([high[rest], new_high])
            limit, peak = np.concatenate([limit[rest], new_limit]), np.concatenate([peak[rest], new_peak])


def shards(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[Shard]:
    held, size = [], 0
    for batch in batches:
        for first in range(0, len(batch), 1000):
            part = batch.slice(first, 1000)
            held.append(part)
            size += len(part["terms"].flatten())
            if size >= SHARD_POSTINGS:
                yield shard_of(held, weights, n_docs, n_terms)
                held, size = [], 0
    if size:
        yield shard_of(held, weights, n_docs, n_terms)


def shard_of(parts: list[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int) -> Shard:
    table = pa.Table.from_batches(parts).combine_chunks()
    numbers = lambda name: table[name].to_numpy()
    flat = lambda name: pa.chunked_array([c.flatten() for c in table[name].chunks]).to_numpy()
    sizes = np.concatenate([np.diff(c.offsets.to_numpy()) for c in table["terms"].chunks])
    malus = 100 - LENGTH_PART + LENGTH_PART * numbers("n_terms") * n_docs // n_terms
    return Shard(numbers("doc_id"), malus, np.repeat(np.arange(len(sizes)), sizes), flat("terms"), flat("counts"), weights)


def search_turn(docs: DataFrame, wanted: DataFrame, best: int) -> DataFrame:
    """The best documents of every task for each item of ``wanted`` (item number, term): item, doc_id, score."""
    by_item: dict[int, list[bytes]] = {}
    for row in wanted.collect():
        by_item.setdefault(row["number"], []).append(row["term"].encode("utf-8"))
    vocabulary = sorted({term for terms in by_item.values() for term in terms})
    numbers = {term: i for i, term in enumerate(vocabulary)}
    searches = [(item, np.array(sorted(numbers[t] for t in terms))) for item, terms in sorted(by_item.items())]
    counted = settled(counted_documents(docs, numbers))
    totals = counted.agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    n_docs, n_terms = totals["docs"], totals["terms"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {item: np.zeros((0, 2), np.int64) for item, _ in searches}
        for shard in shards(batches, weights, n_docs, n_terms):
            for item, terms in searches:
                found[item] = shard.search(terms, found[item], best)
        for item, rows in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), item)), pa.array(rows[:, 1]), pa.array(rows[:, 0])], ["number", "doc_id", "score"])

    return counted.mapInArrow(run, "number BIGINT, doc_id BIGINT, score BIGINT")


def ranked_documents(docs: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``key``, rank (from 1), doc_id, score.

    Terms are runs of letters and digits, A-Z in lower case.  With N documents
    that have a term, L terms in all of them and n in one document, a term that
    stands in df documents weighs w = floor(1000 * ln((2N + 2) / (2df + 1))),
    and tf occurrences of it add w * (10**9 * tf div (1000 * tf + 20 * m)),
    where m = 50 + (50 * n * N div L).  Only scores above 0 count; equal ones
    stand by ascending doc_id.

    Rows that share a key are one item with the terms of all of them, and a
    missing key is one too.  An item or document without terms (also a null or
    empty text) is in no result; each row of ``docs`` is a document, rows
    without doc_id are left out of it all.  Without items or documents the
    result is empty.  Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    terms = settled(item_terms(items, key, text))
    ids = terms.select("item").distinct()
    named = settled(ids.select("item", F.monotonically_increasing_id().alias("number")))
    wanted = terms.join(named.withColumnRenamed("item", "named"), F.col("item").eqNullSafe(F.col("named"))).select("number", "term")
    turns = 1 + terms.count() // TURN_TERMS
    parts = [search_turn(texts, wanted.where(F.pmod(F.xxhash64("number"), F.lit(turns)) == turn), best) for turn in range(turns)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(named.withColumnRenamed("number", "of"), F.col("number") == F.col("of")).select(F.col("item").alias(key), "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, area: str) -> DataFrame:
    """The 50 documents most like each text of the ``benchmark`` table."""
    return ranked_documents(read_documents(spark, area), spark.read.parquet(f"{area.rstrip('/')}/benchmark.parquet"))
