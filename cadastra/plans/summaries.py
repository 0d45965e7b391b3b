"""Small stored summaries of the market that take in one release at a time.

The state after a release has one row for each department: exact row counts
and mergeable sketches of the transactions, parcels and prices so far.  A new
release is read once, summarised and merged with the newest state; lines of
earlier releases are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions import is_finite, release_of, to_number
from cadastra.operators.cleaning import normalize_nulls, quoted
from cadastra.plans import transactions as T
from cadastra.plans.silver import silver_root
from cadastra.sources.bronze import MUTATIONS, read_table
from cadastra.sources.tables import read_all_versions, write_table

#: Size of a quantile sketch: ranks are right to about a third of a percent.
PRICE_SKETCH = 800

SUMMARY_SCHEMA = "release STRING, code_departement STRING, n_rows BIGINT, transactions BINARY, parcels BINARY, n_prices BIGINT, prices BINARY"


def release_summary(lines: DataFrame) -> DataFrame:
    """Row counts and sketches per department of some lines: the columns of a stored state but ``release``."""
    price = to_number(F.expr("CASE WHEN nature_mutation = '" + T.SALE + "' THEN valeur_fonciere END"))
    rows = lines.select("code_departement", "id_mutation", "id_parcelle", F.when(is_finite(price), price).alias("price"))
    return rows.groupBy("code_departement").agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("id_mutation").alias("transactions"), F.hll_sketch_agg("id_parcelle").alias("parcels"),
        F.count("price").alias("n_prices"), F.kll_sketch_agg_double("price", PRICE_SKETCH).alias("prices"))


def merged_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """One state from two, per department (a missing code is a department like any other)."""
    return old.unionByName(new).groupBy("code_departement").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("transactions").alias("transactions"), F.hll_union_agg("parcels").alias("parcels"),
        F.sum("n_prices").alias("n_prices"), F.kll_merge_agg_double("prices", PRICE_SKETCH).alias("prices"))


def take_in_releases(bronze: DataFrame, table: str) -> DataFrame:
    """Add the releases that the stored summaries lack, oldest first; returns every stored state."""
    spark = bronze.sparkSession
    states = read_all_versions(spark, table, SUMMARY_SCHEMA)
    done = {r["release"] for r in states.select("release").distinct().collect()}
    file = quoted("_source_file")
    # only the file names are read here; their range lets the scan of a release skip the row groups of others
    names = bronze.groupBy(release_of(file).alias("release")).agg(F.min(file).alias("first"), F.max(file).alias("last")).where("release IS NOT NULL").collect()
    newest = max(done, default=None)
    for release, first, last in sorted(tuple(r) for r in names if r["release"] not in done):
        lines = bronze.where(file.between(first, last) & (release_of(file) == release))
        state = release_summary(normalize_nulls(lines, ["valeur_fonciere"]))
        if newest is not None:
            state = merged_summaries(states.where(F.col("release") == newest).drop("release"), state)
        write_table(state.select(F.lit(release).alias("release"), *state.columns), table, "parquet")
        states, newest = read_all_versions(spark, table, SUMMARY_SCHEMA), release
    return states


def median_price() -> Column:
    """The approximate median price of a stored state; null without prices."""
    return F.when(F.col("n_prices") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(0.5)))


def update_market_summaries(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Transactions, parcels and median price so far, per department after each release."""
    states = take_in_releases(read_table(spark, bronze_dir, MUTATIONS), f"{silver_root(spark, bronze_dir)}/market_summaries")
    return states.select("release", "code_departement", "n_rows", F.hll_sketch_estimate("transactions").alias("approx_transactions"),
                         F.hll_sketch_estimate("parcels").alias("approx_parcels"), "n_prices", median_price().alias("approx_median_price"))
