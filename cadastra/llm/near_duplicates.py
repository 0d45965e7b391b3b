"""Near-duplicate documents by MinHash.

A document is the set of its distinct five-word shingles.  One hash function
gives the whole signature: the hashes are split into bins by their first bits
and the smallest of each bin is kept; an empty bin borrows from another one,
in an order that is fixed for each bin.  Bands of the signature form buckets.

Documents with equal sets are one node.  Members of a bucket are compared by
their sketches (a bit of each bin) first.  What may be similar is connected to
groups, and within each group full sets decide which members are linked; linked
nodes form components.

A task compares the members of a group in place and gives only as many links as
connect them, so rows grow with the members of a group and not with its pairs.
A group too large for one task is cut into parts, and any two parts meet in some
task: no two members of a bucket or a group are left uncompared unless they are
connected already.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm.documents import read_documents, settled, shuffle_partitions
from cadastra.llm.wordhash import chunks, mixed, sequences, words_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5

#: Linked from this similarity on, in hundredths.
SIMILAR = 75

#: Bins of a signature, and the bins of a band.  Every bin is in one of the 128 bands: two documents of similarity 0.75
#: differ in all of them about once in 10**21 cases, and those of a few words, whose shingles may share a bin, in 10**8.
BINS = 512
BAND = 4
BANDS = BINS // BAND

#: What one task compares: so many sketches, or full sets of so many shingles in all (32 MB).
SKETCHES_AT_ONCE = 20_000
SHINGLES_AT_ONCE = 4_000_000

_BORROW = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1)
_BAND_SALT = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, a text without words none."""
    words = words_of(texts, lower=True)
    shingles = sequences(words.hashes, SHINGLE) if len(words.hashes) >= SHINGLE else words.hashes[:0]
    sets = []
    for first, end in zip(words.offsets[:-1], words.offsets[1:]):
        if end - first >= SHINGLE:
            sets.append(np.unique(shingles[first:end - SHINGLE + 1]))
        elif end > first:
            sets.append(sequences(words.hashes[first:end], int(end - first)) + np.uint64(end - first))
        else:
            sets.append(words.hashes[:0])
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin (``shingles`` is sorted and not empty)."""
    bits = np.uint64(64 - BINS.bit_length() + 1)
    bins, first = np.unique(shingles >> bits, return_index=True)
    filled = np.zeros(BINS, bool)
    filled[bins.astype(np.int64)] = True
    smallest = np.zeros(BINS, np.uint64)
    smallest[filled] = shingles[first]
    empty = np.flatnonzero(~filled)
    lenders = _BORROW[empty]
    smallest[empty] = smallest[lenders[np.arange(len(empty)), np.argmax(filled[lenders], axis=1)]]
    return smallest


def band_keys(smallest: np.ndarray) -> np.ndarray:
    bands = smallest.reshape(BANDS, BAND)
    keys = _BAND_SALT.copy()
    for column in range(BAND):
        keys = mixed(keys + bands[:, column])
    return keys


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit of the smallest hash of each bin, 0 for an empty bin, packed into longs (``shingles`` is sorted).

    Where two sketches differ, the smaller of the two hashes is in one set
    only, so sets have at least as many shingles apart as sketches have bits.
    """
    bins, first = np.unique(shingles >> np.uint64(64 - BINS.bit_length() + 1), return_index=True)
    bits = np.zeros(BINS, np.uint8)
    bits[bins.astype(np.int64)] = mixed(shingles[first]) & np.uint64(1)
    return np.packbits(bits, bitorder="little").view(np.int64)


def set_signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit hash of the set (two longs), the band keys and the sketch (null for an empty set)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch["text"]):
                sets = shingle_sets(texts)
                sums = [(mixed(s).sum(dtype=np.uint64), mixed(s + np.uint64(1)).sum(dtype=np.uint64)) for s in sets]
                marks = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
                signatures = [signature(s) if len(s) else None for s in sets]
                bands = [None if s is None else band_keys(s).view(np.int64) for s in signatures]
                sketches = [sketch(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()), pa.array(marks[:, 0]),
                     pa.array(marks[:, 1]), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return docs.mapInArrow(run, "doc_id BIGINT, n_shingles BIGINT, set_a BIGINT, set_b BIGINT, bands ARRAY<BIGINT>, sketch ARRAY<BIGINT>")


def full_sets(docs: DataFrame) -> DataFrame:
    """group, node, size, sketch, shingles: the full set of each document with words; ``docs`` has doc_id, text and group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch["text"]):
                sets = shingle_sets(texts)
                filled = [i for i, s in enumerate(sets) if len(s)]
                rows, sets = pa.array([first + i for i in filled], pa.int64()), [sets[i] for i in filled]
                yield pa.RecordBatch.from_arrays(
                    [batch["group"].take(rows), batch["doc_id"].take(rows), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([sketch(s) for s in sets], pa.list_(pa.int64())), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["group", "node", "size", "sketch", "shingles"])

    return docs.mapInArrow(run, "group BIGINT, node BIGINT, size BIGINT, sketch ARRAY<BIGINT>, shingles ARRAY<BIGINT>")


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node with an edge: node, root.  ``edges`` has columns a and b.

    Every node takes the name of the neighbour (or itself) with the lowest
    hash and the edges are renamed, until all edges are loops.  Hashes are in
    no order along a chain, so each round leaves at most about two thirds of
    the names.
    """
    edges, roots = settled(edges.select("a", "b")), None
    ranked = lambda node: F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("name"))
    while True:
        both = edges.union(edges.select("b", "a"))
        names = settled(both.groupBy("a").agg(F.min(ranked("b")).alias("lowest")).select("a", F.least("lowest", ranked("a"))["name"].alias("to")))
        if roots is None:
            roots = names.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            roots = settled(roots.join(names, F.col("root") == F.col("a"), "left").select("node", F.coalesce("to", "root").alias("root")))
        left, right = names.select(F.col("a").alias("x"), F.col("to").alias("new_a")), names.select(F.col("a").alias("y"), F.col("to").alias("new_b"))
        edges = settled(edges.join(left, F.col("a") == F.col("x")).join(right, F.col("b") == F.col("y"))
                        .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).where("a != b").distinct())
        if edges.isEmpty():
            least = roots.groupBy("root").agg(F.min("node").alias("least")).withColumnRenamed("root", "of")
            return settled(roots.join(least, F.col("root") == F.col("of")).select("node", F.col("least").alias("root")))


def may_be_similar(size: int, bits: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Whether a set can be linked with each of others at all, by their sizes and sketches; false only if it cannot."""
    smaller, larger = np.minimum(size, sizes), np.maximum(size, sizes)
    apart = np.bitwise_count(sketches ^ bits).sum(axis=1, dtype=np.int64)
    # with d shingles in one set only, the sets share (size + sizes - d) / 2 of (size + sizes + d) / 2
    return (100 * smaller >= SIMILAR * larger) & ((100 + SIMILAR) * apart <= (100 - SIMILAR) * (size + sizes))


def are_similar(one: np.ndarray, others: list[np.ndarray], marks: np.ndarray) -> np.ndarray:
    """Whether a set is similar enough to each of others for a link; ``marks`` has a zero for every shingle number."""
    sizes = np.array([len(s) for s in others])
    marks[one] = 1
    shared = np.add.reduceat(marks[np.concatenate(others)], np.cumsum(sizes) - sizes, dtype=np.int64)
    marks[one] = 0
    return 100 * shared >= SIMILAR * (len(one) + sizes - shared)


def first_linked(sizes: np.ndarray, sketches: np.ndarray, sets: list[np.ndarray] | None, marks: np.ndarray | None) -> np.ndarray:
    """For each member of a group the first one that it is connected with; without ``sets`` sketches alone decide.

    A member is compared only with those that nothing has reached yet.
    """
    first, waiting = np.arange(len(sizes)), np.arange(len(sizes))
    while len(waiting) > 1:
        start, waiting = waiting[0], waiting[1:]
        reached = [start]
        while reached and len(waiting):
            one = reached.pop()
            linked = may_be_similar(sizes[one], sketches[one], sizes[waiting], sketches[waiting])
            if sets is not None and linked.any():
                linked[linked] = are_similar(sets[one], [sets[i] for i in waiting[linked]], marks)
            first[waiting[linked]] = start
            reached.extend(waiting[linked])
            waiting = waiting[~linked]
    return first


def dealt(rows: DataFrame, weight: Column, limit: int) -> DataFrame:
    """``rows`` (a written table) with a column ``task``: any two rows of a group share a task, and none gets much more than ``limit``."""
    weights = rows.groupBy("group").agg(F.sum(weight).alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    tasks = max(total // limit + 1, shuffle_partitions(rows.sparkSession))
    large = weights.where(F.col("weight") > limit).select(F.col("group").alias("of"), F.ceil(2 * F.col("weight") / limit).alias("parts"))
    part = F.pmod(F.xxhash64("node"), "parts")
    meetings = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: other != part),
                           lambda other: F.xxhash64("group", F.least(part, other), F.greatest(part, other)))
    together = F.array(F.pmod(F.xxhash64("group"), F.lit(tasks)))
    return (rows.join(F.broadcast(large), F.col("group") == F.col("of"), "left")
            .withColumn("task", F.explode(F.when(F.col("parts").isNull(), together).otherwise(meetings))).drop("of", "parts"))


def connecting_pairs(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect what is linked within each group of a task.

    ``rows`` has task, group, node, size and sketch; with a column ``shingles``
    full sets decide, else sketches alone.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("node", "ascending")]).combine_chunks()
        groups, nodes, sizes = (table[name].to_numpy() for name in ("group", "node", "size"))
        sketches = table["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(nodes), -1)
        sets = marks = None
        if "shingles" in table.column_names:
            known, numbers = np.unique(table["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True)
            sets, marks = np.split(numbers, np.cumsum(sizes)[:-1]), np.zeros(len(known), np.uint8)
        first = np.arange(len(nodes))
        edges = np.flatnonzero(np.diff(groups)) + 1
        for low, high in zip([0, *edges], [*edges, len(nodes)]):
            first[low:high] = low + first_linked(sizes[low:high], sketches[low:high], sets and sets[low:high], marks)
        linked = nodes != nodes[first]
        return pa.table({"a": nodes[linked], "b": nodes[first][linked]})

    return rows.groupBy("task").applyInArrow(run, "a BIGINT, b BIGINT").distinct()


def similar_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents with similar full sets that connect all such documents among those that ``pairs`` connect."""
    groups = components(pairs).select(F.col("node").alias("of"), F.col("root").alias("group"))
    sets = settled(full_sets(docs.join(groups, F.col("doc_id") == F.col("of")).select("doc_id", "text", "group")))
    return connecting_pairs(dealt(sets, F.col("size"), SHINGLES_AT_ONCE))


def bucket_members(nodes: DataFrame) -> DataFrame:
    """group, node, size, sketch: every set of each bucket that has at least two.

    A set is known by its own hash, not by its node: a document with several
    texts has a sketch for each of them.
    """
    entries = nodes.select(F.explode("bands").alias("group"), F.col("set_a").alias("member"))
    bucket = Window.partitionBy("group").orderBy("member")
    met = entries.withColumn("near", F.coalesce(F.lag("member").over(bucket), F.lead("member").over(bucket))).where("near IS NOT NULL")
    return met.join(nodes.select("set_a", "node", "size", "sketch"), F.col("member") == F.col("set_a")).select("group", "node", "size", "sketch")


def link_nodes(members: DataFrame, docs: DataFrame) -> DataFrame | None:
    """Components of the nodes that share a bucket: node, root; None if no two are linked.

    ``members`` is a written table of ``bucket_members``; ``docs`` has the texts.
    """
    pairs = settled(connecting_pairs(dealt(members, F.lit(1), SKETCHES_AT_ONCE)))
    if pairs.isEmpty():
        return None
    links = settled(similar_pairs(pairs, docs))
    return None if links.isEmpty() else components(links)


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """Component of every document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id reachable over links and ``kept`` is
    true for the document that bears it.  Documents without words (also null
    and empty texts) are linked with nothing.  Every row gives one row; rows
    that share an id count as one document that holds all their texts, and a
    row without id is linked with nothing, has no component and is kept.
    Only doc_id and text are read; other columns may have any name.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = settled(set_signatures(texts))
    nodes = (signed.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_a", "set_b")
             .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))
    nodes = settled(nodes)
    roots = link_nodes(settled(bucket_members(nodes)), texts)
    named = signed.join(nodes.select(F.col("set_a").alias("a"), F.col("set_b").alias("b"), "node"),
                        (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b")) & F.col("doc_id").isNotNull(), "left")
    if roots is not None:
        named = named.join(roots.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left")
    else:
        named = named.withColumn("root", F.lit(None).cast("long"))
    component = F.coalesce("root", "node", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id; all columns stay, whatever their names.

    Texts without words and rows without id stay, and rows that share the id
    of a document that stays do too; an empty table stays empty.
    """
    copies = near_duplicate_components(docs).where(~F.col("kept")).select(F.col("doc_id").alias("of_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["of_copy"], "left_anti")


def near_duplicate_report(spark: SparkSession, area: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicate_components(read_documents(spark, area))
