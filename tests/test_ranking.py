"""Exact order statistics against a brute-force computation, including a hot group and ties."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cadastra.operators.ranking import (
    lower_median_position,
    percent_position,
    rank_values,
    select_positions,
)


def brute_positions(rows, fractions):
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    out = {}
    for g, vs in groups.items():
        vs = sorted(vs)
        n = len(vs)
        out[g] = (n, {name: vs[math.ceil(num * n / den) - 1] for name, (num, den) in fractions.items()})
    return out


def make_rows(seed, n_groups=5, hot_share=0.6, n=3000):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = 0 if rnd.random() < hot_share else rnd.randint(1, n_groups)
        v = float(rnd.choice([rnd.randint(0, 50), rnd.random() * 1000, 7.0]))
        rows.append((g, v))
    rows.append((None, 3.0))
    rows.append((99, -1.0))
    return rows


def test_lower_median_and_deciles_match_brute_force(spark):
    rows = make_rows(1)
    df = spark.createDataFrame(rows, "g int, v double")
    positions = {"med": lower_median_position, **{f"p{k}": percent_position(k) for k in (10, 50, 90)}}
    got = {r.g: (r.n, {k: r[k] for k in positions}) for r in
           select_positions(df, ["g"], "v", positions, n_buckets=8).collect()}
    want = brute_positions(rows, {"med": (1, 2), "p10": (10, 100), "p50": (50, 100), "p90": (90, 100)})
    assert got == want


def test_rank_values_match_brute_force(spark):
    rows = make_rows(2)
    df = spark.createDataFrame(rows, "g int, v double")
    got = {(r.g, r.v): (r.n_below, r.n_equal, r.n) for r in rank_values(df, ["g"], "v", n_buckets=8).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for (g, v), (below, equal, n) in got.items():
        vs = groups[g]
        assert below == sum(1 for x in vs if x < v)
        assert equal == sum(1 for x in vs if x == v)
        assert n == len(vs)
    assert len(got) == len({(g, v) for g, v in rows})


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.integers(-5, 5).map(float)), min_size=1, max_size=60))
def test_median_property(spark, rows):
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.n, r.med) for r in
           select_positions(df, ["g"], "v", {"med": lower_median_position}, n_buckets=4).collect()}
    want = {g: (n, d["med"]) for g, (n, d) in brute_positions(rows, {"med": (1, 2)}).items()}
    assert got == want
