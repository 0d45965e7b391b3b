"""Repeated passages and near duplicates against brute force, on small invented texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from cadastra.llm import documents, near_duplicates, passages, substring_dedup, suffix_dedup

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def invented_texts(seed: int = 3) -> list[tuple]:
    """Rows with shared passages, copies, near copies, repetitive, empty, null and very long texts."""
    pick = random.Random(seed)
    words = ["w%d" % i for i in range(300)] + ["é", "of", "the"]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n))
    shared = prose(70)
    rows = [(i, prose(pick.randint(1, 150))) for i in range(20)]
    rows += [(20 + i, prose(5) + " " + shared[i * 3:] + "\n" + prose(9)) for i in range(15)]
    rows += [(40, rows[3][1]), (41, rows[3][1]), (42, "ab " * 400), (43, "ab " * 380), (44, ""), (45, None), (46, "é" * 90), (47, "é" * 60),
             (48, prose(6_000) + shared), (49, shared.upper()), (None, shared), (None, shared), (5, rows[5][1])]
    base = prose(100).split()
    for i in range(25):  # near copies: one to twelve words changed
        copy = list(base)
        for at in pick.sample(range(100), 1 + i // 2):
            copy[at] = "other%d" % i
        rows.append((100 + i, " ".join(copy)))
    return rows


def removed_units(rows: list[tuple], cut, length: int) -> list[tuple]:
    order = lambda i: float("inf") if i is None else i
    first: dict = {}
    texts = [(i, cut((t or "").encode())) for i, t in rows]
    for i, units in texts:
        for at in range(len(units) - length + 1):
            key = tuple(units[at:at + length])
            first[key] = min(first.get(key, float("inf")), order(i))
    out = []
    for i, units in texts:
        gone = np.zeros(len(units), bool)
        for at in range(len(units) - length + 1):
            if first[tuple(units[at:at + length])] < order(i):
                gone[at:at + length] = True
        out.append((i, units, gone))
    return out


@pytest.mark.parametrize("hot_blocks", [2_000, 0])
@pytest.mark.parametrize("length", [50, 24])
def test_repeated_bytes_equal_brute_force(spark, length, hot_blocks):
    rows = invented_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id BIGINT, text STRING, block STRING").repartition(5)
    want = []
    for i, units, gone in removed_units(rows, list, length):
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        want.append((i, len(units), int(gone.sum()), spans, hashlib.sha256(bytes(u for u, g in zip(units, gone) if not g)).hexdigest()))
    got = [tuple(r) for r in suffix_dedup.repeated_byte_digests(docs, length, hot_blocks).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("hot_blocks", [2_000, 0])
@pytest.mark.parametrize("length", [50, 12])
def test_repeated_words_equal_brute_force(spark, length, hot_blocks):
    rows = invented_texts()
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(5)
    want = [(i, len(units), int(gone.sum()), hashlib.sha256(b" ".join(u for u, g in zip(units, gone) if not g)).hexdigest())
            for i, units, gone in removed_units(rows, WORD.findall, length)]
    got = [tuple(r) for r in substring_dedup.repeated_word_digests(docs, length, hot_blocks).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("search", [suffix_dedup.double_prefixes, substring_dedup.stream_passages])
def test_searches_name_the_smallest_id(search):
    pick = np.random.default_rng(5)
    length = 9
    segments = [pick.choice([b"a", b"b"], size=int(n)) for n in pick.integers(length, 200, 40)]
    unit = b" ".join if search is substring_dedup.stream_passages else b"".join
    counts, least = np.array([len(s) - length + 1 for s in segments]), pick.integers(0, 30, 40)
    first: dict = {}
    for s, i in zip(segments, least):
        for at in range(len(s) - length + 1):
            key = tuple(s[at:at + length])
            first[key] = min(first.get(key, 99), i)
    want = [first[tuple(s[at:at + length])] for s in segments for at in range(len(s) - length + 1)]
    assert search([unit(s.tolist()) for s in segments], counts, least, length).tolist() == want


def test_texts_are_cut_between_characters(spark):
    same = "né en " * 12
    docs = spark.createDataFrame([(1, same, 7), (2, "à" + same + "ü", 8), (3, None, 9)], "doc_id BIGINT, text STRING, found INT")
    got = {r.doc_id: r for r in suffix_dedup.drop_repeated_bytes(docs).collect()}
    assert (got[1].text, got[2].text, got[3].text, got[2].found) == (same, "àü", None, 8)
    assert suffix_dedup.drop_repeated_bytes(docs.limit(0)).count() == 0


def brute_components(rows: list[tuple]) -> dict:
    lower = bytes(range(256)).translate(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256)))
    sets: dict = {}
    for i, text in rows:
        words = WORD.findall((text or "").encode().translate(lower))
        sets.setdefault(i, []).append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = {i: i for i in sets if i is not None}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in root:
        for j in root:
            if i < j and any(a and b and 100 * len(a & b) >= 75 * len(a | b) for a in sets[i] for b in sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in root}


def test_near_duplicate_components_equal_brute_force(spark):
    rows = invented_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id BIGINT, text STRING, node INT").repartition(5)
    want = brute_components(rows)
    got = near_duplicates.near_duplicate_components(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert all(r.kept == (r.doc_id is None or want[r.doc_id] == r.doc_id) for r in got)
    assert max(want.values()) > 0 and len(set(want.values())) < len(want)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect() if r.doc_id is not None} == set(want.values())
    assert near_duplicates.near_duplicate_components(docs.limit(0)).count() == 0


def components_by_hand(texts: list[str]) -> list[int]:
    """The smallest linked index of each text, from all pairs."""
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in (t.split() for t in texts)]
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if 100 * shared >= 75 * (len(a) + len(sets[j]) - shared):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(texts))]


def test_large_group_of_short_near_copies_costs_few_comparisons(spark, monkeypatch):
    # invented copies of one short text, each with edits of its own, so that many are similar to few others; some are cut short
    pick = random.Random(5)
    base, texts = [f"w{i}" for i in range(60)], []
    for i in range(700):
        copy = base[:60 - pick.choice([0, 0, 0, 5, 12])]
        for at in pick.sample(range(len(copy)), pick.randint(0, 4)):
            copy[at] = f"edit{i}-{at}" if i % 5 else f"edit{i % 3}"
        texts.append(" ".join(copy))
    compared = []
    real = near_duplicates.similar_pairs
    monkeypatch.setattr(near_duplicates, "similar_pairs", lambda pairs, sets: (compared.append(pairs.count()), real(pairs, sets))[1])
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").repartition(4)).collect()
    expected = components_by_hand(texts)
    assert len(set(expected)) > 20
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(expected))
    assert sum(compared) < 20 * len(texts)


def test_parts_of_a_large_group_all_meet(spark, monkeypatch):
    # invented families of near copies of one text; the limits make every family too large for one task
    monkeypatch.setattr(near_duplicates, "SKETCHES_AT_ONCE", 30)
    monkeypatch.setattr(near_duplicates, "SHINGLES_AT_ONCE", 1_500)
    pick = random.Random(8)
    base, texts = [f"w{i}" for i in range(60)], []
    for i in range(150):
        copy = list(base)
        for at in pick.sample(range(60), pick.randint(0, 4)):
            copy[at] = f"edit{i // 2}-{at}"
        texts.append(" ".join(copy))
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")).collect()
    expected = components_by_hand(texts)
    assert 1 < len(set(expected)) < len(texts)
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(expected))


def test_one_document_of_each_large_group_stays(spark, monkeypatch):
    # invented copies that differ in their last word, in groups too large for one task
    monkeypatch.setattr(near_duplicates, "SKETCHES_AT_ONCE", 10)
    monkeypatch.setattr(near_duplicates, "SHINGLES_AT_ONCE", 500)
    rows = [(i, " ".join(f"w{i % 3}-{k}" for k in range(50)) + f" end{i}") for i in range(90)]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2]


def test_similar_members_are_connected_by_one_pair_each(spark):
    rows = [(0, 7, node, 100, [5] * 8) for node in range(300)] + [(0, 8, node, 100, [5] * 8) for node in (400, 401)] + [(0, 8, 402, 10, [5] * 8)]
    members = spark.createDataFrame(rows, "task BIGINT, group BIGINT, node BIGINT, size BIGINT, sketch ARRAY<BIGINT>")
    pairs = near_duplicates.connecting_pairs(members).collect()
    assert sorted((r.b, r.a) for r in pairs) == [(0, node) for node in range(1, 300)] + [(400, 401)]


def test_long_words_that_power_sums_confuse(spark):
    # words whose letters follow the parity of the ones in their position, and the opposite word
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    opposite = word.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, " ".join([word] * 60)), (2, " ".join([opposite] * 60))], "doc_id BIGINT, text STRING")
    assert {r.component_id for r in near_duplicates.near_duplicate_components(docs).collect()} == {1, 2}
    assert {r.n_removed for r in substring_dedup.repeated_word_digests(docs).collect() if r.doc_id == 2} == {0}


def test_chains_and_stars_join_whatever_the_centre(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(60, 50)]
    roots = near_duplicates.components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")).collect()
    assert {r.node: r.root for r in roots} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 50: 50, 60: 50}


def hashes_in_bins(bins: range, offset: int, bit: int) -> list[int]:
    """For each bin a hash near ``offset`` that gives the sketch this bit."""
    shift = 64 - near_duplicates.BINS.bit_length() + 1
    near = np.arange(offset, offset + 64, dtype=np.uint64)
    return [next(int(v) for v in near + np.uint64(i << shift) if int(near_duplicates.mixed(np.array([v], np.uint64))[0]) & 1 == bit) for i in bins]


def test_similar_sets_are_linked_however_their_sketches_differ(spark):
    # two sets of similarity 0.75 whose every different shingle changes a bit of the sketch
    lowest, next_ones = hashes_in_bins(range(512), 1_000, 0), hashes_in_bins(range(188), 2_000, 1)
    one = np.unique(np.array(lowest + next_ones, np.uint64))
    other = np.unique(np.array(lowest[100:] + next_ones + hashes_in_bins(range(100, 200), 0, 1), np.uint64))
    assert len(one) == len(other) == 700 and len(np.intersect1d(one, other)) == 600
    sketches = [near_duplicates.sketch(s) for s in (one, other)]
    assert int(np.bitwise_count((sketches[0] ^ sketches[1]).view(np.uint64)).sum()) == 200
    rows = [(0, 1, node, len(s), bits.tolist(), s.view(np.int64).tolist()) for node, s, bits in zip((5, 6), (one, other), sketches)]
    schema = "task BIGINT, group BIGINT, node BIGINT, size BIGINT, sketch ARRAY<BIGINT>"
    for members in (spark.createDataFrame(rows, schema + ", shingles ARRAY<BIGINT>"), spark.createDataFrame([r[:5] for r in rows], schema)):
        assert [tuple(r) for r in near_duplicates.connecting_pairs(members).collect()] == [(6, 5)]


def test_short_messages_between_blocks_and_buckets_stay_small():
    parts = (np.array([7, 8], np.uint32), np.array([1, 1], np.uint32), np.array([3, 4], np.int64), [b"ab", b"c"])
    sent = passages.squeeze(parts)
    assert len(sent) < 100
    back = passages.unsqueeze(sent)
    assert [p.tolist() for p in back[:3]] == [p.tolist() for p in parts[:3]] and back[3] == parts[3]
    assert [p.dtype for p in back[:3]] == [p.dtype for p in parts[:3]]


def test_shuffle_files_are_freed_after_a_table_is_written(spark, tmp_path, monkeypatch):
    seen, real, before = [], DataFrameWriter.parquet, spark.conf.get(documents.FREE_SHUFFLES)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(spark.conf.get(documents.FREE_SHUFFLES)), real(self, path))[1])
    documents.write_parquet(spark.range(50).repartition(3), str(tmp_path / "rows"))
    assert documents.settled(spark.range(50).groupBy("id").count()).count() == 50
    assert seen == ["true", "true"] and spark.conf.get(documents.FREE_SHUFFLES) == before


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    sets = [s for s in near_duplicates.shingle_sets([(text or "").encode() for _, text in invented_texts()]) if len(s)]
    sketches = [near_duplicates.sketch(s).view(np.uint64) for s in sets]
    for one, bits in zip(sets, sketches):
        for other, others in zip(sets, sketches):
            assert np.bitwise_count(bits ^ others).sum() <= len(np.setxor1d(one, other))


def test_short_similar_texts_share_a_band(spark):
    # invented texts of 8 and 7 words: 3 of 4 shingles are equal, and few bins of their signatures
    rows = []
    for i in (20807, 26417, 71149, 112136, 114861, 170106, 252629, 337200, 624419, 640177, 667170, 687966):
        words = [f"w{i}-{k}" for k in range(8)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:7]))]
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_each_text_of_a_repeated_id_finds_its_near_copies(spark):
    # invented documents of three texts of different length under one id, and a near copy of each text under an id of its own
    rows = []
    for i in range(0, 400, 10):
        for k, length in enumerate((30, 80, 200)):
            text = " ".join(f"w{i}-{k}-{at}" for at in range(length))
            rows += [(i, text), (i + 1 + k, text + " end")]
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 10 for i, _ in rows}
