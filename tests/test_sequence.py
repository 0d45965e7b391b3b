"""The previous row in order within groups, with one group spread over many partitions."""

from __future__ import annotations

import random

from cadastra.operators.sequence import previous_in_order


def test_previous_row_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        group = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c", None])
        rows.append((group, rnd.randint(0, 40), f"id{i:05d}", float(i)))
    df = spark.createDataFrame(rows, "g string, d int, k string, v double")
    got = {r.k: (r.prev_d, r.prev_k, r.prev_v) for r in previous_in_order(df, "g", ["d", "k"], ["v"], partitions=8).collect()}
    want = {}
    by_group = {}
    for g, d, k, v in rows:
        by_group.setdefault(g, []).append((d, k, v))
    for g, items in by_group.items():
        items.sort(key=lambda t: (t[0], t[1]))
        for i, (d, k, v) in enumerate(items):
            want[k] = (None, None, None) if g is None or i == 0 else items[i - 1]
    assert got == want
