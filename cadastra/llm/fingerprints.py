"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points is hashed, and of every ``WINDOW``
consecutive hashes the smallest is kept (the rightmost of equal ones), with
its position.  Two texts that share a passage of ``WINDOW + GRAM - 1`` code
points therefore always share a kept hash.  A text shorter than that is one
window; a text shorter than a gram is one gram.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.documents import read_documents, shuffle_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM = 12
WINDOW = 48

_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of every run of ``gram`` code points."""
    hashes, size = (codes.astype(np.uint64) + np.uint64(1)) * _ODD, 1
    factor = np.uint64(0xD6E8FEB86659FD93)
    while size < gram:
        step = min(size, gram - size)
        hashes = hashes[:-step] * factor + hashes[step:]
        hashes ^= hashes >> _HALF
        hashes *= _ODD
        size += step
    return hashes


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes of a text and their positions, in order of position; both empty for an empty text."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = gram_hashes(codes, min(gram, len(codes)))
    smallest, places, size = hashes, np.arange(len(hashes)), 1
    window = min(window, len(hashes))
    while size < window:
        step = min(size, window - size)
        right = smallest[step:] <= smallest[:-step]
        smallest = np.where(right, smallest[step:], smallest[:-step])
        places = np.where(right, places[step:], places[:-step])
        size += step
    places = places[np.concatenate([[True], places[1:] != places[:-1]])]
    return hashes[places], places


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes over all hashes of two sets of distinct hashes; 1 for two empty sets."""
    if not len(a) and not len(b):
        return 1.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def fingerprint_documents(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint of every whole text: doc_id, hashes (as signed longs) and positions, in order of position.

    A null text counts as empty and has no hashes.  Every row gives one row;
    only doc_id and text are read, other columns may have any name.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [winnow(t.as_py() or "", gram, window) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([h.view(np.int64) for h, _ in kept], pa.list_(pa.int64())),
                 pa.array([p for _, p in kept], pa.list_(pa.int64()))], ["doc_id", "hashes", "positions"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id BIGINT, hashes ARRAY<BIGINT>, positions ARRAY<BIGINT>")


def with_next_document(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Documents dealt into blocks so that each meets its successor: part, spare, id, text.

    The order is by descending id (a null id last) and, between equal ids, by
    descending text; the first document follows the last one.  Blocks are
    ranges of ids cut at ids that occur, so the successor of a block's last
    document is the one at the cut: that document goes to both blocks, in the
    second one as a spare.  Only the cuts (one per block) reach the driver.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("id"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text"), F.lit("")).alias("text"))
    n = blocks or shuffle_partitions(spark)
    ends = keyed.agg(F.max("id").alias("top"), F.percentile_approx("id", [k / n for k in range(1, n)] or [0.5], 100 * n).alias("cuts")).first()
    if ends.top is None:
        cuts, top = np.empty(0, np.int64), None
    else:
        cuts, top = np.unique(np.array([c for c in ends.cuts if c < ends.top], np.int64)), ends.top

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            part = np.searchsorted(cuts, ids)
            at_cut = np.isin(ids, cuts)
            rows = np.concatenate([np.arange(len(ids)), np.flatnonzero(at_cut), np.flatnonzero(ids == top)])
            parts = np.concatenate([part, part[at_cut] + 1, np.zeros(int((ids == top).sum()), np.int64)])
            spare = np.concatenate([np.zeros(len(ids), np.int32), np.full(int(at_cut.sum()), 1, np.int32), np.full(int((ids == top).sum()), 2, np.int32)])
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(spare), taken["id"], taken["doc_id"], taken["text"]],
                                             ["part", "spare", "id", "doc_id", "text"])

    return (keyed.mapInArrow(deal, "part BIGINT, spare INT, id BIGINT, doc_id BIGINT, text STRING")
            .repartition(n, "part").sortWithinPartitions("part", "spare", F.desc("id"), F.desc("text")))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half (rounded down) replaced by as many first characters of ``following``, or all."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint of each document, of an edited copy of it, and how alike they are.

    The edited copy ends in the beginning of the next document (by descending
    id).  ``near_edited`` and ``near_next`` compare the document's kept hashes
    with those of the edited copy and of the next document.  A null text
    counts as empty; two texts without hashes are alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict | None = None
        for batch in batches:
            out: list[tuple] = []
            for row in batch.to_pylist():
                row["kept"] = None
                if waiting and waiting["part"] == row["part"]:
                    out.append(_compared(waiting, row, gram, window))
                waiting = row if not row["spare"] else None
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=_COMPARED)

    return with_next_document(docs).mapInArrow(run, COMPARED_SCHEMA)


COMPARED_SCHEMA = ("doc_id BIGINT, n_chars BIGINT, edited_sha256 STRING, fingerprint STRING, edited_fingerprint STRING, "
                   "near_edited DOUBLE, near_next DOUBLE")
_COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                       ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compared(doc: dict, following: dict, gram: int, window: int) -> dict:
    edited = edited_text(doc["text"], following["text"])
    for row in (doc, following):
        if row["kept"] is None:
            row["kept"] = np.unique(winnow(row["text"], gram, window)[0])
    changed = np.unique(winnow(edited, gram, window)[0])
    return {"doc_id": doc["doc_id"], "n_chars": len(doc["text"]), "edited_sha256": hashlib.sha256(edited.encode("utf-8")).hexdigest(),
            "fingerprint": written(doc["kept"]), "edited_fingerprint": written(changed),
            "near_edited": likeness(doc["kept"], changed), "near_next": likeness(doc["kept"], following["kept"])}


def written(hashes: np.ndarray) -> str:
    """A set of hashes as text: the upper 32 bits of each in hexadecimal, in ascending order."""
    return (hashes >> _HALF).astype(">u4").tobytes().hex()


def fingerprint_report(spark: SparkSession, area: str) -> DataFrame:
    """Fingerprints of all documents, set against an edited copy and the next document."""
    return compare_with_edits(read_documents(spark, area))
