"""The transactions cleaning job and its steps, from bronze lines to the silver table.

Steps, in an order that is part of the semantics:

1. read the nine used columns as untouched text;
2. turn missing-value tokens into null;
3. collapse rows equal in the nine columns (numbers compared by value);
4. keep single-lot sales ('Vente', exactly) of the chosen department;
5. type the values and drop rows without a numeric price and area;
6. derive the district from the commune code (an unreadable code fails the
   job) and the price per square metre.

Step 4 only tests columns that are part of the duplicate key, so applying it
before step 3 gives the same rows.  Spark then pushes the department and
nature tests into the Parquet scan and only the rows in scope are shuffled
for the de-duplication: one shuffle for the whole job, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions import (
    district_code,
    integral_value,
    iso_date,
    to_integral,
    to_number,
    unit_price,
)
from cadastra.operators.cleaning import (
    collapse_copies,
    normalize_nulls,
    numeric_value,
    quoted,
    select_text_columns,
)
from cadastra.plans import sqltext as q
from cadastra.sources.bronze import MUTATIONS, read_table

TRANSACTION_COLUMNS = [
    "code_departement", "code_commune", "date_mutation", "nature_mutation", "nombre_lots",
    "type_local", "surface_reelle_bati", "valeur_fonciere", "nombre_pieces_principales",
]
TRANSACTION_NUMERIC = ["nombre_lots", "surface_reelle_bati", "valeur_fonciere", "nombre_pieces_principales"]
TRANSACTION_TEXT = [c for c in TRANSACTION_COLUMNS if c not in TRANSACTION_NUMERIC]
SILVER_COLUMNS = ["Arrondissement", "annee_mutation", "prix_m2", "type_local", "nombre_pieces_principales"]
SILVER_SCHEMA = ("Arrondissement INT, annee_mutation INT, prix_m2 DOUBLE, type_local STRING, "
                 "nombre_pieces_principales INT")
NATIONAL_COLUMNS = ["code_departement", "code_commune", "annee_mutation", "prix_m2", "type_local",
                    "nombre_pieces_principales"]

PARIS = "75"
SALE = "Vente"


# ---------------------------------------------------------------- DataFrame steps

def transaction_text(bronze: DataFrame) -> DataFrame:
    """The nine used columns as untouched text, chosen by name."""
    return select_text_columns(bronze, TRANSACTION_COLUMNS)


def null_normalized(bronze: DataFrame) -> DataFrame:
    """The nine columns with missing-value tokens made null."""
    return normalize_nulls(transaction_text(bronze), TRANSACTION_COLUMNS)


def single_lot_sales(rows: DataFrame, department: str | None = PARIS, nature: str = SALE, lots: float = 1.0) -> DataFrame:
    """Rows of one department (all when ``department`` is None), exact nature, lots numerically ``lots``.

    Exact text: no trimming or case folding.  The tests also hold on raw
    text (no token equals the department or nature), so they can run before
    token replacement and reach the scan.
    """
    cond = (quoted("nature_mutation") == F.lit(nature)) & (to_number("nombre_lots") == F.lit(lots))
    if department is not None:
        cond = (quoted("code_departement") == F.lit(department)) & cond
    return rows.where(cond)


def collapsed_transactions(rows: DataFrame, count_column: str | None = "n_copies") -> DataFrame:
    """One row per class of copies of null-normalized rows, with the copy count."""
    return collapse_copies(rows, TRANSACTION_COLUMNS, TRANSACTION_NUMERIC, count_column)


def typed_detail(collapsed: DataFrame, with_district: bool = True) -> DataFrame:
    """Typed silver detail of collapsed, in-scope rows; rows without numeric price or area dropped."""
    price, area = numeric_value("valeur_fonciere"), numeric_value("surface_reelle_bati")
    kept = priced_classes(collapsed)
    date = iso_date(quoted("date_mutation"))
    cols = [
        quoted("code_departement"), quoted("code_commune"),
        date.alias("date_mutation"), quoted("nature_mutation"),
        numeric_value("nombre_lots").alias("nombre_lots"), quoted("type_local"),
        area.alias("surface_reelle_bati"), price.alias("valeur_fonciere"),
        integral_value(numeric_value("nombre_pieces_principales")).alias("nombre_pieces_principales"),
        F.year(date).alias("annee_mutation"),
    ]
    if with_district:
        cols.append(district_code(quoted("code_commune")).alias("Arrondissement"))
    cols.append(unit_price(price, area).alias("prix_m2"))
    return kept.select(*cols)


def priced_classes(collapsed: DataFrame) -> DataFrame:
    """Collapsed in-scope classes that have a numeric price and area (the ones that become silver rows)."""
    return collapsed.where(numeric_value("valeur_fonciere").isNotNull()
                           & numeric_value("surface_reelle_bati").isNotNull())


def silver_columns() -> list:
    """The five silver columns computed from the key parts of collapsed classes."""
    price, area = numeric_value("valeur_fonciere"), numeric_value("surface_reelle_bati")
    return [
        district_code(quoted("code_commune")).alias("Arrondissement"),
        F.year(iso_date(quoted("date_mutation"))).alias("annee_mutation"),
        unit_price(price, area).alias("prix_m2"),
        quoted("type_local"),
        integral_value(numeric_value("nombre_pieces_principales")).alias("nombre_pieces_principales"),
    ]


def clean_transaction_detail_rows(bronze: DataFrame, department: str | None = PARIS, with_district: bool = True) -> DataFrame:
    """The full typed rows behind the transactions silver table (twelve columns)."""
    scoped = single_lot_sales(transaction_text(bronze), department)
    rows = normalize_nulls(scoped, TRANSACTION_COLUMNS)
    return typed_detail(collapsed_transactions(rows, None), with_district)


def clean_transaction_rows(bronze: DataFrame) -> DataFrame:
    """The transactions silver rows: district, year, price per m², premises type, rooms."""
    return clean_transaction_detail_rows(bronze).select(*SILVER_COLUMNS)


def national_transaction_rows(bronze: DataFrame) -> DataFrame:
    """The cleaning rules for every department, keeping department and commune code."""
    return clean_transaction_detail_rows(bronze, department=None, with_district=False).select(*NATIONAL_COLUMNS)


def typed_lines(bronze: DataFrame) -> DataFrame:
    """Every bronze line with typed values; unusable text becomes null, nothing raises."""
    text = ["id_mutation", "date_mutation", "nature_mutation", "valeur_fonciere", "code_commune",
            "code_departement", "nombre_lots", "type_local", "surface_reelle_bati",
            "nombre_pieces_principales", "surface_terrain"]
    rows = normalize_nulls(bronze.select(*[quoted(c).cast("string").alias(c) for c in text],
                                         quoted("_ingested_at")), text)
    date = iso_date(quoted("date_mutation"))
    return rows.select(
        quoted("id_mutation"), date.alias("date_mutation"), F.year(date).alias("annee_mutation"),
        quoted("nature_mutation"), to_number(quoted("valeur_fonciere")).alias("valeur_fonciere"),
        quoted("code_commune"), quoted("code_departement"),
        to_number(quoted("nombre_lots")).alias("nombre_lots"), quoted("type_local"),
        to_number(quoted("surface_reelle_bati")).alias("surface_reelle_bati"),
        to_integral(quoted("nombre_pieces_principales")).alias("nombre_pieces_principales"),
        to_number(quoted("surface_terrain")).alias("surface_terrain"),
        quoted("_ingested_at"),
    )


def dedupe_transaction_rows(bronze: DataFrame) -> DataFrame:
    """One row per class of copies under the duplicate rule, with numbers as values and ``n_copies``."""
    collapsed = collapsed_transactions(null_normalized(bronze))
    return collapsed.select(
        *[quoted(c) for c in TRANSACTION_TEXT],
        *[numeric_value(c).alias(c) for c in TRANSACTION_NUMERIC],
        "n_copies",
    )


# ---------------------------------------------------------------- queries

def read_transactions_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Scan landed transaction lines and keep the nine used columns as untouched text."""
    return transaction_text(read_table(spark, bronze_dir, MUTATIONS))


def normalize_transaction_nulls(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The nine transaction columns with missing-value tokens turned into null."""
    return null_normalized(read_table(spark, bronze_dir, MUTATIONS))


def paris_single_lot_scope(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Single-lot Paris sales, nine text columns otherwise untouched."""
    return normalize_nulls(single_lot_sales(transaction_text(read_table(spark, bronze_dir, MUTATIONS))), TRANSACTION_COLUMNS)


def dedupe_transactions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Classes of repeated transaction rows under the cleaning's duplicate rule, with copy counts."""
    return dedupe_transaction_rows(read_table(spark, bronze_dir, MUTATIONS))


def typed_transactions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every transaction line with typed dates, numbers and integers."""
    return typed_lines(read_table(spark, bronze_dir, MUTATIONS))


def clean_transactions_rows_query(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The transactions silver rows computed from bronze, without writing them."""
    return clean_transaction_rows(read_table(spark, bronze_dir, MUTATIONS))


def clean_transactions_detail(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The twelve typed columns behind each transactions silver row."""
    return clean_transaction_detail_rows(read_table(spark, bronze_dir, MUTATIONS))


# ---------------------------------------------------------------- the result in plain SQL

_NINE_TOKENS = ",\n       ".join(f"{q.tok(c)} AS {c}" for c in TRANSACTION_COLUMNS)
_KEYED = ",\n       ".join(
    [f"{c}" for c in TRANSACTION_TEXT]
    + [f"{q.num(c)} AS n_{c}, CASE WHEN {q.num(c)} IS NULL THEN {c} END AS t_{c}" for c in TRANSACTION_NUMERIC]
)

NORMALIZED_TRANSACTIONS_SQL = f"SELECT {_NINE_TOKENS}\nFROM mutations"

DISTINCT_TRANSACTIONS_SQL = f"""SELECT DISTINCT {_KEYED}
FROM ({NORMALIZED_TRANSACTIONS_SQL}) src"""

_DETAIL_SELECT = f"""code_departement, code_commune, {q.iso_date('date_mutation')} AS date_mutation,
       nature_mutation, n_nombre_lots AS nombre_lots, type_local,
       n_surface_reelle_bati AS surface_reelle_bati, n_valeur_fonciere AS valeur_fonciere,
       {q.integral('n_nombre_pieces_principales')} AS nombre_pieces_principales,
       CAST(year({q.iso_date('date_mutation')}) AS INTEGER) AS annee_mutation"""

CLEAN_TRANSACTIONS_DETAIL_SQL = f"""SELECT {_DETAIL_SELECT},
       CAST(right(code_commune, 2) AS INTEGER) AS Arrondissement,
       {q.unit_price('n_valeur_fonciere', 'n_surface_reelle_bati')} AS prix_m2
FROM ({DISTINCT_TRANSACTIONS_SQL}) d
WHERE code_departement = '75' AND nature_mutation = 'Vente' AND n_nombre_lots = 1
  AND n_valeur_fonciere IS NOT NULL AND n_surface_reelle_bati IS NOT NULL"""

CLEAN_TRANSACTIONS_SQL = f"""SELECT Arrondissement, annee_mutation, prix_m2, type_local, nombre_pieces_principales
FROM ({CLEAN_TRANSACTIONS_DETAIL_SQL}) t"""

NATIONAL_TRANSACTIONS_SQL = f"""SELECT code_departement, code_commune,
       CAST(year({q.iso_date('date_mutation')}) AS INTEGER) AS annee_mutation,
       {q.unit_price('n_valeur_fonciere', 'n_surface_reelle_bati')} AS prix_m2,
       type_local, {q.integral('n_nombre_pieces_principales')} AS nombre_pieces_principales
FROM ({DISTINCT_TRANSACTIONS_SQL}) d
WHERE nature_mutation = 'Vente' AND n_nombre_lots = 1
  AND n_valeur_fonciere IS NOT NULL AND n_surface_reelle_bati IS NOT NULL"""

READ_TRANSACTIONS_BRONZE_SQL = "SELECT " + ", ".join(TRANSACTION_COLUMNS) + " FROM mutations"

PARIS_SINGLE_LOT_SCOPE_SQL = f"""SELECT * FROM ({NORMALIZED_TRANSACTIONS_SQL}) n
WHERE code_departement = '75' AND nature_mutation = 'Vente' AND {q.num('nombre_lots')} = 1"""

DEDUPE_TRANSACTIONS_SQL = f"""SELECT code_departement, code_commune, date_mutation, nature_mutation, type_local,
       n_nombre_lots AS nombre_lots, n_surface_reelle_bati AS surface_reelle_bati,
       n_valeur_fonciere AS valeur_fonciere, n_nombre_pieces_principales AS nombre_pieces_principales,
       count(*) AS n_copies
FROM (SELECT {_KEYED} FROM ({NORMALIZED_TRANSACTIONS_SQL}) s) k
GROUP BY {", ".join(TRANSACTION_TEXT + [p + c for c in TRANSACTION_NUMERIC for p in ("n_", "t_")])}"""

_TYPED_TEXT = ["id_mutation", "date_mutation", "nature_mutation", "valeur_fonciere", "code_commune",
               "code_departement", "nombre_lots", "type_local", "surface_reelle_bati",
               "nombre_pieces_principales", "surface_terrain"]

TYPED_TRANSACTIONS_SQL = f"""SELECT id_mutation, {q.iso_date('date_mutation')} AS date_mutation,
       CAST(year({q.iso_date('date_mutation')}) AS INTEGER) AS annee_mutation,
       nature_mutation, {q.num('valeur_fonciere')} AS valeur_fonciere, code_commune, code_departement,
       {q.num('nombre_lots')} AS nombre_lots, type_local, {q.num('surface_reelle_bati')} AS surface_reelle_bati,
       {q.integral(q.num('nombre_pieces_principales'))} AS nombre_pieces_principales,
       {q.num('surface_terrain')} AS surface_terrain, _ingested_at
FROM (SELECT {", ".join(f"{q.tok(c)} AS {c}" for c in _TYPED_TEXT)}, _ingested_at FROM mutations) m"""
