"""Shards, source mixture, quality rules, license scan and fingerprints, on small invented texts with odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadastra.llm import fingerprints, licenses, mixing, quality, sharding

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, size STRING"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, repeated rows and texts, one long text, one source with most rows, a clashing column."""
    rows = [(i, f"text {i} " * (i % 17 + 1), "en" if i % 3 else "fr", "big" if i % 4 else f"s{i % 7}", "x") for i in range(600)]
    rows += [(700, None, None, None, None), (701, "", "en", "s1", ""), (702, "long " * 3_000, "en", "big", "x"), (None, "no id", "en", "s2", "x")]
    rows += [rows[5], rows[5]] + [(800 + i, "the same text " * 9, "en", "copies", "x") for i in range(150)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(6)


def test_shards_are_even_and_numbered(spark, odd_docs):
    rows, docs = odd_docs
    got = sharding.shard_documents(docs, 6).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id])) for r in got)
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.size
    assert set(sizes) == set(range(6))
    longest = 3_000 * 5 + 8
    assert max(sizes.values()) - min(sizes.values()) <= longest + sum(sizes.values()) / 6 * 0.2
    for shard in sizes:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert sharding.shard_documents(docs.limit(0), 6).count() == 0


def test_equal_texts_share_a_shard_unless_they_fit_in_none(spark):
    # Invented copies: groups of a twentieth to nine tenths of a shard, and one of nearly two shards.
    rows = [(i, f"one of its own {i} " * 5) for i in range(1_500)]
    for group, copies in enumerate((1_200, 600, 400, 250, 120, 60, 30)):
        rows += [(10_000 * (group + 1) + i, f"copied text number {group} " * 4) for i in range(copies)]
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in rows], "doc_id BIGINT, text STRING, lang STRING, source STRING").repartition(6)
    got = sharding.shard_documents(docs, 6).collect()
    assert len(got) == len(rows)
    sizes, shards_of, bytes_of = Counter(), {}, Counter()
    for r in got:
        sizes[r.shard] += r.size
        bytes_of[r.text_crc32] += r.size
        shards_of.setdefault(r.text_crc32, set()).add(r.shard)
    share = sum(sizes.values()) / 6
    assert max(sizes.values()) <= 1.1 * share and min(sizes.values()) >= 0.9 * share
    split = [text for text, shards in shards_of.items() if len(shards) > 1]
    assert split == [text for text, size in bytes_of.items() if size > share] and len(split) == 1


def targets_by_hand(sizes: dict) -> dict:
    """Share by weight; cut the sources above three times their size; share what is left among the others; repeat."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        free = [s for s in order if s not in fixed]
        rest = sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 3 * sizes[s] + 1e-9]
        if not above:
            return fixed | share
        fixed |= {s: 3.0 * sizes[s] for s in above}


def test_mixture_meets_its_targets(spark, odd_docs):
    rows, docs = odd_docs
    got = mixing.mix_sources(docs).collect()
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    want = targets_by_hand(sizes)
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source]) and 0 <= r.taken <= 3 * r.size
    assert len(got) == len(rows)
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert Counter((r.doc_id, r.taken) for r in again) == Counter((r.doc_id, r.taken) for r in got)
    repeated = mixing.repeat_by_mixture(docs.where("doc_id != 5"))
    assert repeated.columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_better_documents_are_sampled_more_often(spark):
    rows = [(i, ("plain words here " if i % 2 else "## 12 ## 34 #### ") * 5, "en", "b", "") for i in range(2_000)] + [(9_000, "w " * 40_000, "en", "a", "")]
    taken = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).where("source = 'b' AND taken % 15 = 0 OR source = 'b' AND size = 20")
    rate = {r.good: r.rate for r in taken.groupBy((F.col("doc_id") % 2).alias("good")).agg(F.avg(F.col("taken") / F.col("size")).alias("rate")).collect()}
    assert rate[1] >= rate[0]


def statistics_by_hand(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_statistics_and_verdicts(spark):
    pick = np.random.default_rng(2)
    clean = [" ".join("".join(pick.choice(list("abcdefgh"), pick.integers(2, 8))) for _ in range(pick.integers(60, 200))) for _ in range(300)]
    # Invented junk: symbols after each word, one line over and over, few words, windows that overlap themselves.
    junk = [re.sub(" ", " ## $$ ", clean[0]), "\n".join(["same line again"] * 40), "too short", "a a a a b c\x0ba a a", " \n \x0c", ""]
    rows = [(i, t, "en", "s", "") for i, t in enumerate(clean + junk)] + [(900, None, None, None, None), (0, clean[0], "en", "s", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = quality.judge_documents(docs).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics_by_hand(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (r.doc_id < 300)
    left = quality.keep_good_documents(docs)
    assert left.columns == docs.columns and left.count() == 301
    assert quality.judge_documents(docs.limit(0)).count() == 0


def invented_prose(pick: np.random.Generator, n: int, longest: int = 8) -> list[str]:
    return [" ".join("".join(pick.choice(list("abcdefgh"), pick.integers(2, longest))) for _ in range(pick.integers(60, 200))) for _ in range(n)]


@pytest.mark.parametrize("copies", [True, False])
def test_a_third_of_junk_is_rejected(spark, copies):
    pick = np.random.default_rng(3)
    # Invented junk: symbols after each word, as copies of one text or as different texts.
    junk = [text.replace(" ", " ## $$ ") for text in invented_prose(pick, 100)]
    texts = invented_prose(pick, 200) + (junk[:1] * 100 if copies else junk)
    docs = spark.createDataFrame([(i, t, "en", "s", "") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in quality.judge_documents(docs).where("kept").collect()} == set(range(200))


def test_mostly_repeated_lines_are_rejected_and_a_refrain_is_not(spark):
    pick = np.random.default_rng(4)
    prose = invented_prose(pick, 200)
    # An invented page of links: two short lines again and again between lines of their own, so that no three words repeat.
    links = "\n".join(f"more\nback\npage{i} about topic{i}" for i in range(40))
    refrain = "\n".join(["sing it once again", *invented_prose(pick, 1), "sing it once again"])
    docs = spark.createDataFrame([(i, t, "en", "s", "") for i, t in enumerate([*prose, refrain, links])], SCHEMA)
    got = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert not got[201].base_failed and {i for i, r in got.items() if r.kept} == set(range(201))


def test_junk_in_a_small_source_and_a_rare_language_is_rejected(spark):
    pick = np.random.default_rng(5)
    few = invented_prose(pick, 6), invented_prose(pick, 6, longest=20)
    # Invented junk: symbols after each word of the last text of the small source and of the rare language, whose words are long.
    rows = [(t, "en", "s") for t in invented_prose(pick, 200)]
    rows += [(t, lang, source) for texts, lang, source in zip(few, ("en", "fi"), ("small", "s")) for t in [*texts[:5], texts[5].replace(" ", " ## $$ ")]]
    docs = spark.createDataFrame([(i, *row, "") for i, row in enumerate(rows)], SCHEMA)
    assert {r.doc_id for r in quality.judge_documents(docs).where("NOT kept").collect()} == {205, 211}


def test_license_phrases_and_notices(spark):
    texts = {
        1: "Released Under the MIT License, under the mit-license! CC BY-NC", 2: "apache license, version 2.0", 3: "under the mitlicense", 4: None, 5: "",
        6: "x " * 9 + "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the files), to deal in the Software without restriction", 7: "under under the mit license cc by nc nc"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id BIGINT, text STRING, score INT")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    phrases = {tuple(p.split()): label for p, label in licenses.PHRASES.items()}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(at, label) for at in range(len(words)) for p, label in phrases.items() if tuple(words[at:at + len(p)]) == p]
        starts = [at for at, _ in places]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, got[i].base_labels.split(","))) <= set(got[i].labels.split(",")) and 0 <= got[i].score <= 1
    assert (got[6].labels, got[6].n_base) == ("mit", 0) and got[6].score > 0.5
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_winnowing_keeps_a_hash_of_every_shared_passage():
    pick = np.random.default_rng(8)
    letters = lambda n: "".join(pick.choice(list("abcde é"), n))
    for _ in range(50):
        passage = letters(fingerprints.WINDOW + fingerprints.GRAM - 1)
        a, b = (fingerprints.winnow(letters(int(pick.integers(0, 200))) + passage + letters(int(pick.integers(0, 200))))[0] for _ in range(2))
        assert len(np.intersect1d(a, b))
    hashes, places = fingerprints.winnow("ab" * 40, gram=2, window=4)
    full = fingerprints.gram_hashes(np.frombuffer(("ab" * 40).encode("utf-32-le"), np.uint32), 2)
    want = sorted({max(i for i in range(s, s + 4) if full[i] == full[s:s + 4].min()) for s in range(len(full) - 3)})
    assert places.tolist() == want and (hashes == full[want]).all()


def test_edited_copies_follow_the_order_of_ids(spark):
    rows = [(i, f"document number {i} " * (i % 5), 1) for i in range(1, 60)] + [(77, None, 1), (78, "é", 1), (79, "é", 1)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, part INT").repartition(5)
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    order = sorted(rows, reverse=True)
    assert len(got) == len(rows)
    for (i, text, _), (_, after, _) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
        assert text != edited or (got[i].near_edited, got[i].fingerprint) == (1, got[i].edited_fingerprint)
    assert got[78].fingerprint == got[79].fingerprint and got[79].near_next == 1
    one = fingerprints.compare_with_edits(docs.where("doc_id = 3")).collect()
    assert len(one) == 1 and one[0].near_next == 1
    assert fingerprints.compare_with_edits(docs.limit(0)).count() == 0
