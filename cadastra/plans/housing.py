"""The social housing cleaning job and the reports built on the cleaned records.

The job keeps, per distinct source record, its Paris district (1 to 20) and
its number of financed dwellings.  Records are de-duplicated over every
source column *before* the projection to two columns: two programmes with
the same district and count are two rows of silver.  The two named numeric
columns compare by value ('5.0' equals '5'); all other columns compare
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions import integral_value, to_integral, to_number
from cadastra.operators.cleaning import (
    collapse_copies,
    normalize_nulls,
    numeric_value,
    quoted,
)
from cadastra.operators.expand import repeat_rows
from cadastra.plans import sqltext as q
from cadastra.sources.bronze import HOUSING, read_table

DISTRICT = "arrondissement"
DWELLINGS = "nombre_total_logements_finances"
HOUSING_NUMERIC = [DISTRICT, DWELLINGS]
CATEGORY_COLUMNS = {
    "pla_i": "nombre_logements_pla_i",
    "plus": "nombre_logements_plus",
    "plus_cd": "nombre_logements_plus_cd",
    "pls": "nombre_logements_pls",
}
SILVER_COLUMNS = ["Arrondissement", "nb_logmt_total_finance"]
SILVER_SCHEMA = "Arrondissement INT, nb_logmt_total_finance BIGINT"
LOWEST_DISTRICT, HIGHEST_DISTRICT = 1, 20


def district_of(number: F.Column) -> F.Column:
    """District of a numeric district value: integral and within 1..20, else null."""
    d = integral_value(number)
    return F.when(d.between(LOWEST_DISTRICT, HIGHEST_DISTRICT), d)


def housing_copies(bronze: DataFrame, district: str = DISTRICT, dwellings: str = DWELLINGS) -> DataFrame:
    """One row per class of copies over all columns (two numeric columns by value), with ``n_copies``.

    Every source column is part of the key, so a wide record travels once
    through the shuffle; exact repeats are merged map-side first.  The
    district text of one member is kept as ``text_arrondissement``.
    """
    rows = normalize_nulls(bronze)
    tagged = rows.withColumn("__keep_district", quoted(district))
    out = collapse_copies(tagged, rows.columns, [district, dwellings], "n_copies", keep=["__keep_district"])
    return out.withColumnRenamed("__keep_district", f"text_{DISTRICT}")


def kept_records(bronze: DataFrame, district: str = DISTRICT, dwellings: str = DWELLINGS) -> DataFrame:
    """Distinct source records in districts 1..20, all columns, with ``Arrondissement`` and ``nb_logmt_total_finance``.

    The district test only reads a key column, so it is applied before the
    de-duplication and only Paris-district records are shuffled.
    """
    rows = normalize_nulls(bronze)
    in_paris = rows.where(district_of(to_number(quoted(district))).isNotNull())
    distinct = collapse_copies(in_paris, rows.columns, [district, dwellings], None)
    return distinct.withColumns({
        "Arrondissement": district_of(numeric_value(district)),
        "nb_logmt_total_finance": integral_value(numeric_value(dwellings), "bigint"),
    })


def clean_housing_rows(bronze: DataFrame, district: str = DISTRICT, dwellings: str = DWELLINGS) -> DataFrame:
    """The social housing silver rows: district and financed dwellings per distinct record.

    ``district`` and ``dwellings`` name the two used columns (the raw export
    calls them 'Arrondissement' and 'Nombre total de logements financés').
    """
    return kept_records(bronze, district, dwellings).select(*SILVER_COLUMNS)


def dedupe_housing_rows(bronze: DataFrame) -> DataFrame:
    """Classes of copied records with their id, district text, dwellings number and copy count."""
    return housing_copies(bronze).select(
        quoted("identifiant_livraison"),
        F.col(f"text_{DISTRICT}").alias(DISTRICT),
        numeric_value(DWELLINGS).alias("nb_logmt_total_finance"),
        "n_copies",
    )


def housing_reject_rows(bronze: DataFrame) -> DataFrame:
    """Every record the cleaning drops: further copies ('duplicate') and kept records outside 1..20."""
    copies = housing_copies(bronze).select(
        quoted("identifiant_livraison"), F.col(f"text_{DISTRICT}").alias(DISTRICT),
        numeric_value(DISTRICT).alias("__district"), "n_copies")
    dup = repeat_rows(copies.withColumn("__extra", F.col("n_copies") - 1), "__extra").select(
        F.lit("duplicate").alias("reason"), "identifiant_livraison", DISTRICT)
    invalid = copies.where(district_of(F.col("__district")).isNull()).select(
        F.lit("invalid_district").alias("reason"), "identifiant_livraison", DISTRICT)
    return dup.unionByName(invalid)


def with_financing_year(records: DataFrame) -> DataFrame:
    return records.withColumn("annee_financement", to_integral(quoted("annee_financement_agrement")))


def _dwelling_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("nb_logmt_total_finance").alias("total_logements"),
    )


def housing_by_district(records: DataFrame) -> DataFrame:
    """Records, records without a count and dwellings per district."""
    return records.groupBy("Arrondissement").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("nb_logmt_total_finance").isNull()).alias("n_unknown"),
        F.sum("nb_logmt_total_finance").alias("total_logements"),
    )


# ---------------------------------------------------------------- queries

def read_housing_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The landed social housing export, every column and value as landed."""
    return read_table(spark, bronze_dir, HOUSING)


def clean_social_housing_rows_query(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The social housing silver rows computed from bronze, without writing them."""
    return clean_housing_rows(read_table(spark, bronze_dir, HOUSING))


def dedupe_housing(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Repeated social housing records collapsed over all columns, with copy counts."""
    return dedupe_housing_rows(read_table(spark, bronze_dir, HOUSING))


def social_housing_by_district(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Financed dwellings and records per Paris district."""
    return housing_by_district(kept_records(read_table(spark, bronze_dir, HOUSING)))


def social_housing_by_district_year(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Financed dwellings per district and financing year."""
    recs = with_financing_year(kept_records(read_table(spark, bronze_dir, HOUSING)))
    return _dwelling_sums(recs, ["Arrondissement", "annee_financement"]).select(
        "Arrondissement", "annee_financement", "n_records", "total_logements")


def social_housing_by_landlord(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Financed dwellings per landlord, with the number of districts it operates in."""
    recs = kept_records(read_table(spark, bronze_dir, HOUSING))
    return recs.groupBy("bailleur_social").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("nb_logmt_total_finance").alias("total_logements"),
        F.count_distinct("Arrondissement").alias("n_districts"),
    )


def social_housing_financing_mix_by_district(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Financed dwellings per district split by financing category."""
    recs = kept_records(read_table(spark, bronze_dir, HOUSING))
    return recs.groupBy("Arrondissement").agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.sum(to_integral(quoted(src), "bigint")).alias(name) for name, src in CATEGORY_COLUMNS.items()],
    )


def housing_rejects_rows_query(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Records dropped by the housing cleaning, with the reason, computed without writing."""
    return housing_reject_rows(read_table(spark, bronze_dir, HOUSING))


# ---------------------------------------------------------------- the result in plain SQL

HOUSING_TEXT_COLUMNS = [
    "adresse_programme", "code_postal", "ville", "annee_financement_agrement", "bailleur_social",
    "nombre_logements_pla_i", "nombre_logements_plus", "nombre_logements_plus_cd", "nombre_logements_pls",
    "mode_realisation", "commentaires", "nature_programme", "coordonnee_x_l93", "coordonnee_y_l93",
    "geo_point_2d",
]

_TOKENS = ",\n       ".join(f"{q.tok(c)} AS {c}" for c in HOUSING_TEXT_COLUMNS + HOUSING_NUMERIC)
NORMALIZED_HOUSING_SQL = f"SELECT identifiant_livraison, {_TOKENS}\nFROM logements_finances"

_HKEY = ["identifiant_livraison"] + HOUSING_TEXT_COLUMNS + [
    p + c for c in HOUSING_NUMERIC for p in ("n_", "t_")]
KEYED_HOUSING_SQL = f"""SELECT identifiant_livraison, {", ".join(HOUSING_TEXT_COLUMNS)},
       {", ".join(f"{q.num(c)} AS n_{c}, CASE WHEN {q.num(c)} IS NULL THEN {c} END AS t_{c}, {c}" for c in HOUSING_NUMERIC)}
FROM ({NORMALIZED_HOUSING_SQL}) n"""

KEPT_HOUSING_SQL = f"""SELECT *, CAST(n_{DISTRICT} AS INTEGER) AS Arrondissement,
       {q.integral(f'n_{DWELLINGS}', 'BIGINT')} AS nb_logmt_total_finance
FROM (SELECT DISTINCT {", ".join(_HKEY)} FROM ({KEYED_HOUSING_SQL}) k) d
WHERE isfinite(n_{DISTRICT}) AND n_{DISTRICT} = floor(n_{DISTRICT}) AND n_{DISTRICT} BETWEEN 1 AND 20"""

CLEAN_SOCIAL_HOUSING_SQL = f"SELECT Arrondissement, nb_logmt_total_finance FROM ({KEPT_HOUSING_SQL}) k"

DEDUPE_HOUSING_SQL = f"""SELECT identifiant_livraison, min({DISTRICT}) AS {DISTRICT},
       n_{DWELLINGS} AS nb_logmt_total_finance, count(*) AS n_copies
FROM ({KEYED_HOUSING_SQL}) k
GROUP BY {", ".join(_HKEY)}"""

SOCIAL_HOUSING_BY_DISTRICT_SQL = f"""SELECT Arrondissement, count(*) AS n_records,
       count(*) FILTER (WHERE nb_logmt_total_finance IS NULL) AS n_unknown,
       CAST(sum(nb_logmt_total_finance) AS BIGINT) AS total_logements
FROM ({KEPT_HOUSING_SQL}) k GROUP BY Arrondissement"""

SOCIAL_HOUSING_BY_DISTRICT_YEAR_SQL = f"""SELECT Arrondissement,
       {q.integral(q.num('annee_financement_agrement'))} AS annee_financement,
       count(*) AS n_records, CAST(sum(nb_logmt_total_finance) AS BIGINT) AS total_logements
FROM ({KEPT_HOUSING_SQL}) k GROUP BY 1, 2"""

SOCIAL_HOUSING_BY_LANDLORD_SQL = f"""SELECT bailleur_social, count(*) AS n_records,
       CAST(sum(nb_logmt_total_finance) AS BIGINT) AS total_logements,
       count(DISTINCT Arrondissement) AS n_districts
FROM ({KEPT_HOUSING_SQL}) k GROUP BY 1"""

SOCIAL_HOUSING_FINANCING_MIX_BY_DISTRICT_SQL = f"""SELECT Arrondissement, count(*) AS n_records,
       {", ".join(f"CAST(sum({q.integral(q.num(src), 'BIGINT')}) AS BIGINT) AS {name}" for name, src in CATEGORY_COLUMNS.items())}
FROM ({KEPT_HOUSING_SQL}) k GROUP BY 1"""

HOUSING_REJECTS_SQL = f"""WITH c AS (SELECT identifiant_livraison, min({DISTRICT}) AS {DISTRICT}, n_{DISTRICT} AS nd,
                  count(*) AS n_copies
           FROM ({KEYED_HOUSING_SQL}) k GROUP BY {", ".join(_HKEY)})
SELECT 'duplicate' AS reason, identifiant_livraison, {DISTRICT}
FROM (SELECT *, unnest(range(n_copies - 1)) AS copy FROM c) d
UNION ALL
SELECT 'invalid_district', identifiant_livraison, {DISTRICT} FROM c
WHERE NOT coalesce(isfinite(nd) AND nd = floor(nd) AND nd BETWEEN 1 AND 20, false)"""
