"""Audit of the two cleaning jobs: stage counts, duplicates, missing values, rejected rows.

The audit needs the duplicate classes of *all* input rows, so unlike the
cleaning job it cannot push its scope filter into the scan: each dataset is
collapsed once (one shuffle, map-side partial aggregation) and every count
is a conditional aggregate over the collapsed classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadastra.functions import district_suffix_or_null, is_number, null_tokens
from cadastra.operators.cleaning import numeric_value, quoted
from cadastra.operators.expand import repeat_rows
from cadastra.plans import housing as H
from cadastra.plans import sqltext as q
from cadastra.plans import transactions as T
from cadastra.sources.bronze import HOUSING, MUTATIONS, read_table


def _in_scope() -> F.Column:
    return ((quoted("code_departement") == F.lit(T.PARIS)) & (quoted("nature_mutation") == F.lit(T.SALE))
            & (numeric_value("nombre_lots") == F.lit(1.0)))


def _priced() -> F.Column:
    return numeric_value("valeur_fonciere").isNotNull() & numeric_value("surface_reelle_bati").isNotNull()


def transaction_counts(bronze: DataFrame) -> DataFrame:
    """One row: loaded, distinct, in_scope and final counts of the transactions job."""
    classes = T.collapsed_transactions(T.null_normalized(bronze))
    return classes.agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).cast("long").alias("loaded"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(_in_scope()).alias("in_scope"),
        F.count_if(_in_scope() & _priced()).alias("final"),
    )


def housing_counts(bronze: DataFrame, district: str = H.DISTRICT, dwellings: str = H.DWELLINGS) -> DataFrame:
    """One row: loaded, distinct and final counts of the social housing job."""
    classes = H.housing_copies(bronze, district, dwellings)
    return classes.agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).cast("long").alias("loaded"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(H.district_of(numeric_value(district)).isNotNull()).alias("final"),
    )


def _stage(name: str, value: F.Column) -> F.Column:
    return F.struct(F.lit(name).alias("stage"), value.cast("long").alias("n_rows"))


def stage_counts(mutations: DataFrame, housing: DataFrame) -> DataFrame:
    """Seven rows (dataset, stage, n_rows) auditing both jobs."""
    dup = F.col("loaded") - F.col("distinct")
    t = transaction_counts(mutations).select(
        F.lit("transactions").alias("dataset"),
        F.array(_stage("loaded", F.col("loaded")), _stage("duplicates_removed", dup),
                _stage("in_scope", F.col("in_scope")), _stage("final", F.col("final"))).alias("s"))
    h = housing_counts(housing).select(
        F.lit("social_housing").alias("dataset"),
        F.array(_stage("loaded", F.col("loaded")), _stage("duplicates_removed", dup),
                _stage("final", F.col("final"))).alias("s"))
    return t.unionByName(h).select("dataset", F.inline("s"))


def duplicate_counts(mutations: DataFrame, housing: DataFrame) -> DataFrame:
    """Per dataset: input rows, distinct rows under its duplicate rule, rows removed."""
    t = transaction_counts(mutations).select(F.lit("transactions").alias("dataset"), "loaded", "distinct")
    h = housing_counts(housing).select(F.lit("social_housing").alias("dataset"), "loaded", "distinct")
    return t.unionByName(h).select(
        "dataset", F.col("loaded").alias("n_rows"), F.col("distinct").alias("n_distinct"),
        (F.col("loaded") - F.col("distinct")).alias("n_removed"))


def _profile(df: DataFrame, dataset: str, columns: list[str], numeric: list[str]) -> DataFrame:
    """Missing and non-numeric value counts per column, in a single pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        is_text = isinstance(df.schema[c].dataType, StringType)
        value = null_tokens(quoted(c)) if is_text else quoted(c)
        aggs.append(F.count_if(value.isNull()).alias(f"__null_{i}"))
        if c in numeric:
            aggs.append(F.count_if(value.isNotNull() & ~F.coalesce(is_number(value), F.lit(False)))
                        .alias(f"__nan_{i}"))
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__null_{i}").alias("n_null"),
            (F.col(f"__nan_{i}") if c in numeric else F.lit(None).cast("long")).alias("n_not_number"),
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.lit(dataset).alias("dataset"), F.col("__rows").alias("n_rows"),
                      F.inline(F.array(*entries))).select(
        "dataset", "column_name", "n_rows", "n_null", "n_not_number")


def transaction_reject_rows(bronze: DataFrame) -> DataFrame:
    """Every transaction row the cleaning drops, with the reason."""
    classes = T.collapsed_transactions(T.null_normalized(bronze))
    cols = [*[quoted(c) for c in T.TRANSACTION_TEXT], *[numeric_value(c).alias(c) for c in T.TRANSACTION_NUMERIC]]
    dup = repeat_rows(classes.select(*cols, (F.col("n_copies") - 1).alias("__extra")), "__extra") \
        .select(F.lit("duplicate").alias("reason"), "*")
    reason = F.when(~F.coalesce(_in_scope(), F.lit(False)), F.lit("out_of_scope")) \
        .when(~_priced(), F.lit("missing_price_or_area"))
    dropped = classes.select(reason.alias("reason"), *cols).where(F.col("reason").isNotNull())
    return dup.unionByName(dropped)


def invalid_codes(bronze: DataFrame) -> DataFrame:
    """Paris commune codes whose district cannot be read, with input rows and fatal distinct rows."""
    rows = T.null_normalized(bronze.where(quoted("code_departement") == F.lit(T.PARIS)))
    bad = rows.where(district_suffix_or_null(quoted("code_commune")).isNull())
    classes = T.collapsed_transactions(bad)
    fatal = _in_scope() & _priced()
    return classes.groupBy("code_commune").agg(
        F.sum("n_copies").cast("long").alias("n_rows"),
        F.count_if(fatal).alias("n_fatal"),
    )


# ---------------------------------------------------------------- queries

def cleaning_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Row counts at each stage of both cleaning jobs."""
    return stage_counts(read_table(spark, bronze_dir, MUTATIONS), read_table(spark, bronze_dir, HOUSING))


def duplicate_stats(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Input, distinct and removed rows of each cleaning job."""
    return duplicate_counts(read_table(spark, bronze_dir, MUTATIONS), read_table(spark, bronze_dir, HOUSING))


def null_profile(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Missing and unusable numeric values per column of both bronze inputs."""
    mut = read_table(spark, bronze_dir, MUTATIONS)
    hou = read_table(spark, bronze_dir, HOUSING)
    t = _profile(T.transaction_text(mut), "transactions", T.TRANSACTION_COLUMNS, T.TRANSACTION_NUMERIC)
    h = _profile(hou, "social_housing", hou.columns, H.HOUSING_NUMERIC)
    return t.unionByName(h)


def invalid_district_codes(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Paris commune codes without a readable district, and whether they would fail the cleaning."""
    return invalid_codes(read_table(spark, bronze_dir, MUTATIONS))


def transactions_rejects_rows_query(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Transaction rows dropped by the cleaning, with the reason, computed without writing."""
    return transaction_reject_rows(read_table(spark, bronze_dir, MUTATIONS))


# ---------------------------------------------------------------- the result in plain SQL

_TCLASSES = f"""SELECT *, count(*) AS n_copies FROM (SELECT {T._KEYED} FROM ({T.NORMALIZED_TRANSACTIONS_SQL}) s) k
GROUP BY ALL"""
_T_SCOPE = "code_departement = '75' AND nature_mutation = 'Vente' AND n_nombre_lots = 1"
_T_PRICED = "n_valeur_fonciere IS NOT NULL AND n_surface_reelle_bati IS NOT NULL"
_HCLASSES = f"""SELECT n_{H.DISTRICT} AS nd, count(*) AS n_copies
FROM ({H.KEYED_HOUSING_SQL}) k GROUP BY {", ".join(H._HKEY)}"""
_H_KEPT = "isfinite(nd) AND nd = floor(nd) AND nd BETWEEN 1 AND 20"

CLEANING_AUDIT_SQL = f"""WITH t AS (SELECT coalesce(sum(n_copies), 0) AS loaded, count(*) AS d,
              count(*) FILTER (WHERE {_T_SCOPE}) AS s,
              count(*) FILTER (WHERE {_T_SCOPE} AND {_T_PRICED}) AS f FROM ({_TCLASSES}) c),
     h AS (SELECT coalesce(sum(n_copies), 0) AS loaded, count(*) AS d,
              count(*) FILTER (WHERE {_H_KEPT}) AS f FROM ({_HCLASSES}) c)
SELECT 'transactions' AS dataset, 'loaded' AS stage, CAST(loaded AS BIGINT) AS n_rows FROM t
UNION ALL SELECT 'transactions', 'duplicates_removed', CAST(loaded - d AS BIGINT) FROM t
UNION ALL SELECT 'transactions', 'in_scope', CAST(s AS BIGINT) FROM t
UNION ALL SELECT 'transactions', 'final', CAST(f AS BIGINT) FROM t
UNION ALL SELECT 'social_housing', 'loaded', CAST(loaded AS BIGINT) FROM h
UNION ALL SELECT 'social_housing', 'duplicates_removed', CAST(loaded - d AS BIGINT) FROM h
UNION ALL SELECT 'social_housing', 'final', CAST(f AS BIGINT) FROM h"""

DUPLICATE_STATS_SQL = f"""SELECT 'transactions' AS dataset, CAST(coalesce(sum(n_copies), 0) AS BIGINT) AS n_rows,
       count(*) AS n_distinct, CAST(coalesce(sum(n_copies), 0) - count(*) AS BIGINT) AS n_removed
FROM ({_TCLASSES}) c
UNION ALL
SELECT 'social_housing', CAST(coalesce(sum(n_copies), 0) AS BIGINT), count(*),
       CAST(coalesce(sum(n_copies), 0) - count(*) AS BIGINT)
FROM ({_HCLASSES}) c"""

INVALID_DISTRICT_CODES_SQL = f"""SELECT code_commune, CAST(sum(n_copies) AS BIGINT) AS n_rows,
       count(*) FILTER (WHERE {_T_SCOPE} AND {_T_PRICED}) AS n_fatal
FROM ({_TCLASSES}) c
WHERE code_departement = '75' AND (code_commune IS NULL OR NOT regexp_matches(right(code_commune, 2), '^[0-9]{{2}}$'))
GROUP BY code_commune"""


def _null_profile_sql() -> str:
    parts = []
    for c in T.TRANSACTION_COLUMNS:
        not_num = (f"count(*) FILTER (WHERE {q.tok(c)} IS NOT NULL AND {q.num(q.tok(c))} IS NULL)"
                   if c in T.TRANSACTION_NUMERIC else "CAST(NULL AS BIGINT)")
        parts.append(f"SELECT 'transactions' AS dataset, '{c}' AS column_name, count(*) AS n_rows, "
                     f"count(*) FILTER (WHERE {q.tok(c)} IS NULL) AS n_null, {not_num} AS n_not_number FROM mutations")
    for c in ["identifiant_livraison"] + H.HOUSING_TEXT_COLUMNS + H.HOUSING_NUMERIC:
        v = c if c == "identifiant_livraison" else q.tok(c)
        not_num = (f"count(*) FILTER (WHERE {v} IS NOT NULL AND {q.num(v)} IS NULL)"
                   if c in H.HOUSING_NUMERIC else "CAST(NULL AS BIGINT)")
        parts.append(f"SELECT 'social_housing', '{c}', count(*), count(*) FILTER (WHERE {v} IS NULL), "
                     f"{not_num} FROM logements_finances")
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

_REJECT_COLUMNS = """code_departement, code_commune, date_mutation, nature_mutation, type_local,
       n_nombre_lots AS nombre_lots, n_surface_reelle_bati AS surface_reelle_bati,
       n_valeur_fonciere AS valeur_fonciere, n_nombre_pieces_principales AS nombre_pieces_principales"""

TRANSACTIONS_REJECTS_SQL = f"""WITH c AS ({_TCLASSES})
SELECT 'duplicate' AS reason, {_REJECT_COLUMNS}
FROM (SELECT *, unnest(range(n_copies - 1)) AS copy FROM c) d
UNION ALL
SELECT CASE WHEN NOT coalesce({_T_SCOPE}, false) THEN 'out_of_scope' ELSE 'missing_price_or_area' END,
       {_REJECT_COLUMNS}
FROM c WHERE NOT coalesce({_T_SCOPE}, false) OR NOT ({_T_PRICED})"""
