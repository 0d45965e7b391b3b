"""Exact order statistics per group that stay distributed when a group is huge.

Spark's exact ``percentile`` keeps every distinct value of a group in one
hash map, and a window over a group sorts the whole group in one task.  Both
break when one group (one district, one year) holds a third of the rows.

Here the values of each group are first collapsed to ``(value, count)``
pairs with a map-side aggregate, then cut into value buckets whose bounds
come from ``percentile_approx`` over the distinct values of the group.  The
approximate bounds only balance the buckets; positions are computed from
exact counts, so every result is exact.  Windows run per bucket (or over the
bucket totals, a few dozen rows per group), never over a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.operators.cleaning import null_safe_join, quoted
from cadastra.operators.pinning import pin

# Number of value buckets per group; bucket bounds are approximate quantiles
# of the group's distinct values, so a bucket holds about 1/N of them.
DEFAULT_BUCKETS = 64
DEFAULT_ACCURACY = 10_000


def _bucket_index(value: Column, bounds: Column, n_bounds: int) -> Column:
    """How many of the sorted ``bounds`` are <= ``value``, as one balanced search-tree expression.

    Each of the about log2(n_bounds) comparisons reads one element of the
    bounds array at a fixed position, so the expression stays small and runs
    in generated code.
    """
    def node(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        probe = F.element_at(bounds, mid + 1)
        return F.when(probe <= value, node(mid + 1, hi)).otherwise(node(lo, mid))
    return node(0, n_bounds)


def value_buckets(
    values: DataFrame,
    groups: Sequence[str],
    value: str,
    n_buckets: int = DEFAULT_BUCKETS,
    accuracy: int = DEFAULT_ACCURACY,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Collapse ``values`` to distinct (group, value, count) rows, each tagged with a bucket.

    A null value is kept as one row per group (bucket null): it counts in
    ``__n_all`` but takes no position.  The tagged table is pinned, so the
    input is computed once for every use below, and every use (and every
    retry after a lost executor) sees the same order-dependent bucket
    bounds.

    Returns ``(counts, totals, sizes)``:
    - counts: groups, value, ``__cnt``, ``__bucket`` (non-null values only)
    - totals: groups, ``__bucket``, ``__bc`` (rows in the bucket), ``__off``
      (rows of the group in lower buckets) and ``__n`` (non-null values of the group)
    - sizes: groups, ``__n`` (non-null values) and ``__n_all`` (all rows), one row per group.
    """
    g = list(groups)
    counts = values.groupBy(*[quoted(c) for c in g], quoted(value)).agg(F.count(F.lit(1)).alias("__cnt"))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = counts.groupBy(*[quoted(c) for c in g]).agg(
        F.percentile_approx(quoted(value), probs, accuracy).alias("__bounds"))
    joined = null_safe_join(counts, bounds, g)
    bucket = F.when(quoted(value).isNotNull(), _bucket_index(quoted(value), F.col("__bounds"), n_buckets - 1))
    tagged = pin(joined.select(*[quoted(c) for c in g], quoted(value), "__cnt", bucket.alias("__bucket")))
    # One aggregate per (group, bucket), null bucket included, then one window
    # per group gives the offsets, the group sizes and one row per group.
    totals = tagged.groupBy(*[quoted(c) for c in g], "__bucket").agg(F.sum("__cnt").alias("__bc"))
    present_bc = F.when(F.col("__bucket").isNotNull(), F.col("__bc")).otherwise(F.lit(0))
    ordered = Window.partitionBy(*[quoted(c) for c in g]).orderBy(F.col("__bucket").asc_nulls_first())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = totals.select(
        "*",
        (F.sum(present_bc).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - present_bc).alias("__off"),
        F.sum(present_bc).over(whole).alias("__n"),
        F.sum("__bc").over(whole).alias("__n_all"),
        F.row_number().over(ordered).alias("__rn"),
    )
    sizes = totals.where(F.col("__rn") == 1).select(*[quoted(c) for c in g], "__n", "__n_all")
    present = tagged.where(F.col("__bucket").isNotNull())
    return present, totals.where(F.col("__bucket").isNotNull()).drop("__rn", "__n_all"), sizes


def rank_values(
    values: DataFrame,
    groups: Sequence[str],
    value: str,
    n_buckets: int = DEFAULT_BUCKETS,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Every distinct value of each group with ``n_below`` (rows strictly smaller), ``n_equal`` and ``n``."""
    g = list(groups)
    counts, totals, _ = value_buckets(values, g, value, n_buckets, accuracy)
    w = Window.partitionBy(*[quoted(c) for c in g], "__bucket").orderBy(quoted(value))
    local = counts.withColumn("__local", F.sum("__cnt").over(w) - F.col("__cnt"))
    ranked = null_safe_join(local, totals.select(*g, "__bucket", "__off", "__n"), g + ["__bucket"])
    return ranked.select(
        *[quoted(c) for c in g], quoted(value),
        (F.col("__off") + F.col("__local")).alias("n_below"),
        F.col("__cnt").alias("n_equal"),
        F.col("__n").alias("n"),
    )


def select_positions(
    values: DataFrame,
    groups: Sequence[str],
    value: str,
    positions: dict[str, Callable[[Column], Column]],
    n_buckets: int = DEFAULT_BUCKETS,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """The value at given 1-based ascending positions of each group.

    ``positions`` maps an output column name to a function of the group's
    count ``n`` of non-null values giving the position (e.g. the lower
    median at ceil(n / 2)).  One row per group present in ``values``:
    groups, ``n``, ``n_all`` (rows, null values included) and one column per
    position (null when out of range, so always null when ``n`` is 0).
    Only the bucket holding each position is windowed.
    """
    g = list(groups)
    counts, totals, per_group = value_buckets(values, g, value, n_buckets, accuracy)
    located = totals.select(
        *[quoted(c) for c in g], "__bucket", "__bc", "__off",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("__name"), fn(F.col("__n")).cast("long").alias("__k"))
            for name, fn in positions.items()
        ])).alias("__t"),
    ).select(*[quoted(c) for c in g], "__bucket", "__bc", "__off", "__t.__name", "__t.__k").where(
        (F.col("__off") < F.col("__k")) & (F.col("__k") <= F.col("__off") + F.col("__bc")))
    cand = null_safe_join(
        counts, located.select(*g, "__bucket", "__name", "__k", "__off"), g + ["__bucket"])
    # The rows are only those of the buckets holding a wanted position, and
    # each position of a group is looked up in a task of its own.
    w = Window.partitionBy(*[quoted(c) for c in g], "__name").orderBy(quoted(value))
    cand = cand.withColumn("__upto", F.col("__off") + F.sum("__cnt").over(w))
    hit = cand.where((F.col("__upto") - F.col("__cnt") < F.col("__k")) & (F.col("__k") <= F.col("__upto")))
    picked = hit.groupBy(*[quoted(c) for c in g]).agg(*[
        F.max(F.when(F.col("__name") == name, quoted(value))).alias(name) for name in positions
    ])
    out = null_safe_join(per_group, picked, g, "left")
    return out.select(*[quoted(c) for c in g], F.col("__n").alias("n"), F.col("__n_all").alias("n_all"),
                      *[quoted(n) for n in positions])


def lower_median_position(n: Column) -> Column:
    """Position ceil(n / 2) of the lower median."""
    return F.floor((n + 1) / 2)


def percent_position(percent: int) -> Callable[[Column], Column]:
    """Position ceil(percent * n / 100), in exact integer arithmetic."""
    return lambda n: F.floor((n * F.lit(percent) + F.lit(99)) / F.lit(100))


def fraction_position(num: int, den: int) -> Callable[[Column], Column]:
    """Position ceil(num * n / den), in exact integer arithmetic."""
    return lambda n: F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den))
