"""Ranked search against scores of every document, worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from cadastra.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked_by_hand(docs, items, best):
    counts = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None and terms(text)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    rows = set()
    for item, own in wanted.items():
        scored = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            scored.append((-sum(weight(t) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c), doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scored if s[0] < 0)[:best], 1)}
    return rows


@pytest.fixture(scope="module")
def corpus():
    """Words of very different frequency, a long text, many equal texts, missing values; made up for the test."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(80)] + ["Été", "ÉTÉ", "x-y", "don't", "İ"]
    text = lambda n: " ".join(words[min(int(draw.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(draw.randint(1, 60)), text(2)) for i in range(400)] + [(i, "W3 w4, w5!", "") for i in range(400, 700)]
    docs += [(700, None, None), (701, "", ""), (702, "... --", ""), (703, "w1 " * 30_000, ""), (None, "w1 w2", "")]
    items = [(i, text(12), None) for i in range(12)] + [(20, None, None), (21, "unknown terms", None), (22, "w3 W4 w4 w5", None), (3, "w70 w71", None), (None, "w9", None)]
    return docs, items


@pytest.mark.parametrize("postings, splits, best", [(1_000_000, 256, 50), (300, 3, 7)])
def test_search_equals_scoring_every_document(spark, corpus, monkeypatch, postings, splits, best):
    monkeypatch.setattr(search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(search, "SPLITS", splits)
    docs, items = corpus
    # other columns may have names that the search uses itself
    found = search.ranked_documents(spark.createDataFrame(docs, "doc_id BIGINT, text STRING, number STRING").repartition(4),
                                    spark.createDataFrame(items, "item_id BIGINT, text STRING, rank STRING"), best=best).collect()
    assert {tuple(r) for r in found} == ranked_by_hand([d[:2] for d in docs], [i[:2] for i in items], best)
    assert len({(r.item_id, r["rank"]) for r in found}) == len(found)


def test_turns_of_items_and_empty_tables(spark, corpus, monkeypatch):
    docs, items = ([row[:2] for row in table] for table in corpus)
    table, asked = spark.createDataFrame(docs, "doc_id BIGINT, text STRING"), spark.createDataFrame(items, "item_id BIGINT, text STRING")
    monkeypatch.setattr(search, "TURN_TERMS", 60)
    assert {tuple(r) for r in search.ranked_documents(table, asked, best=5).collect()} == ranked_by_hand(docs, items, 5)
    assert search.ranked_documents(table.limit(0), asked).count() == search.ranked_documents(table, asked.limit(0)).count() == 0


def test_pieces_of_a_text_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(search, "PIECE", 5)
    text = "Alpha, beta;gamma  ALPHA\nΩmega beta 12ab"
    assert search.term_counts(text) == Counter(t.encode() for t in terms(text))
