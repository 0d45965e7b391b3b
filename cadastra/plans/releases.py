"""Reports on the landed transaction files and releases.

A landed file is ``dvf/<release>/<department>.csv.gz``; every bronze line
keeps the file it came from (``_source_file``) and its landing time
(``_ingested_at``).  These reports watch the bronze area and size
incremental loads.  Each is one or two partially aggregated shuffles; the
per-release tables they join are one row per release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.functions import department_of, iso_date, release_of
from cadastra.operators.cleaning import copy_key_names, normalize_nulls, quoted, with_copy_keys
from cadastra.plans import sqltext as q
from cadastra.plans import transactions as T
from cadastra.sources.bronze import MUTATIONS, read_table

LINE_NUMERIC = ["valeur_fonciere", "surface_reelle_bati", "surface_terrain", "nombre_lots", "nombre_pieces_principales"]
LANDING_COLUMNS = ("_source_file", "_ingested_at")


def file_inventory(bronze: DataFrame) -> DataFrame:
    """One row per landed file: lines, distinct lines, transactions, foreign departments, landing times."""
    classes = bronze.groupBy(*[quoted(c) for c in bronze.columns]).agg(F.count(F.lit(1)).alias("__cnt"))
    department = department_of(quoted("_source_file"))
    other = F.coalesce(quoted("code_departement") != department, F.lit(True))
    per_file = classes.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.sum("__cnt").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("id_mutation").alias("n_transactions"),
        F.sum(F.when(other, F.col("__cnt")).otherwise(F.lit(0))).alias("n_other_department"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )
    return per_file.select(
        "source_file", release_of("source_file").alias("release"), department_of("source_file").alias("department"),
        F.col("n_rows").cast("long"), "n_distinct", "n_transactions", F.col("n_other_department").cast("long"),
        "first_ingested_at", "last_ingested_at")


def release_landing(bronze: DataFrame) -> DataFrame:
    """One row per release with its size, date range and lines dated before the previous release's end."""
    rows = bronze.select(release_of(quoted("_source_file")).alias("release"), "id_mutation", "code_departement",
                         "_ingested_at", iso_date(quoted("date_mutation")).alias("__date"))
    stats = rows.groupBy("release").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id_mutation").alias("n_transactions"),
        F.count_distinct("code_departement").alias("n_departments"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
        F.min("__date").alias("min_date"),
        F.max("__date").alias("max_date"),
    )
    order = Window.orderBy("first_ingested_at", "release")
    prev = stats.select("release", F.lag("max_date").over(order).alias("__prev_max"),
                        F.row_number().over(order).alias("__pos"))
    by_date = rows.where(F.col("__date").isNotNull()).groupBy("release", "__date").agg(F.count(F.lit(1)).alias("__c"))
    late = by_date.join(prev, "release").groupBy("release").agg(
        F.sum(F.when(F.col("__date") <= F.col("__prev_max"), F.col("__c")).otherwise(F.lit(0))).alias("__late"))
    out = stats.join(prev, "release").join(late, "release", "left")
    n_late = F.when(F.col("__pos") == 1, F.lit(None).cast("long")).otherwise(
        F.coalesce(F.col("__late"), F.lit(0)).cast("long"))
    return out.select("release", "n_rows", "n_transactions", "n_departments", "first_ingested_at",
                      "last_ingested_at", "min_date", "max_date", n_late.alias("n_late"))


def release_repeats(bronze: DataFrame) -> DataFrame:
    """Per pair of releases, the number of lines (landing columns ignored) that both carry.

    Each line is collapsed once with the set of releases carrying it (a set
    bounded by the number of releases), then expanded into release pairs.
    """
    columns = [c for c in bronze.columns if c not in LANDING_COLUMNS]
    rows = normalize_nulls(bronze.select(*columns, release_of(quoted("_source_file")).alias("__release")), columns)
    keyed = with_copy_keys(rows, LINE_NUMERIC)
    keys = copy_key_names(columns, LINE_NUMERIC)
    per_line = keyed.groupBy(*[quoted(k) for k in keys]).agg(F.collect_set("__release").alias("__rs"))
    pairs = per_line.select(F.explode(F.expr(
        "filter(flatten(transform(__rs, a -> transform(__rs, b -> named_struct('a', a, 'b', b)))), p -> p.a < p.b)"
    )).alias("__p"))
    return pairs.groupBy(F.col("__p.a").alias("release_a"), F.col("__p.b").alias("release_b")).agg(
        F.count(F.lit(1)).alias("n_lines"))


def refresh_diff(bronze: DataFrame) -> DataFrame:
    """Silver rows per district and year before and after the latest release, with rows added and removed.

    One pass: every duplicate class of the scope is flagged with whether it
    has a line outside the latest release (then it was already in the old
    silver table); old and new silver rows are then counted side by side and
    matched one to one.
    """
    with_release = bronze.withColumn("__release", release_of(quoted("_source_file")))
    latest = with_release.agg(F.max("__release").alias("__latest"))
    tagged = with_release.crossJoin(F.broadcast(latest)).select(
        *[quoted(c) for c in T.TRANSACTION_COLUMNS],
        F.coalesce(F.col("__release") != F.col("__latest"), F.lit(True)).alias("__in_old"))
    rows = normalize_nulls(T.single_lot_sales(tagged), T.TRANSACTION_COLUMNS)
    keyed = with_copy_keys(rows, T.TRANSACTION_NUMERIC)
    keys = copy_key_names(T.TRANSACTION_COLUMNS, T.TRANSACTION_NUMERIC)
    flagged = keyed.groupBy(*[quoted(k) for k in keys]).agg(F.max("__in_old").alias("__in_old"))
    priced = T.priced_classes(flagged)
    silver = T.silver_columns()
    per_row = priced.select(*silver, "__in_old").groupBy(*T.SILVER_COLUMNS).agg(
        F.count_if("__in_old").alias("__old"), F.count(F.lit(1)).alias("__new"))
    per_group = per_row.groupBy("Arrondissement", "annee_mutation").agg(
        F.sum("__old").alias("n_old"), F.sum("__new").alias("n_new"),
        F.sum(F.greatest(F.col("__new") - F.col("__old"), F.lit(0))).alias("n_added"),
        F.sum(F.greatest(F.col("__old") - F.col("__new"), F.lit(0))).alias("n_removed"))
    return per_group.where((F.col("n_added") > 0) | (F.col("n_removed") > 0)).select(
        "Arrondissement", "annee_mutation",
        *[F.col(c).cast("long") for c in ("n_old", "n_new", "n_added", "n_removed")])


# ---------------------------------------------------------------- queries

def bronze_file_inventory(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Lines, repeats, transactions and landing times per landed transaction file."""
    return file_inventory(read_table(spark, bronze_dir, MUTATIONS))


def landing_by_release(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """What each landed release brought, with lines dated before the previous release ended."""
    return release_landing(read_table(spark, bronze_dir, MUTATIONS))


def cross_release_repeats(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Lines republished by a later release, per pair of releases."""
    return release_repeats(read_table(spark, bronze_dir, MUTATIONS))


def silver_refresh_diff(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """What the latest release changes in the transactions silver table, per district and year."""
    return refresh_diff(read_table(spark, bronze_dir, MUTATIONS))


# ---------------------------------------------------------------- the result in plain SQL

_RELEASE = "split_part(_source_file, '/', 2)"
_DEPARTMENT = "regexp_replace(regexp_extract(_source_file, '[^/]*$'), '\\.csv\\.gz$', '')"

BRONZE_FILE_INVENTORY_SQL = f"""SELECT _source_file AS source_file, {_RELEASE} AS release, {_DEPARTMENT} AS department,
       CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct, count(DISTINCT id_mutation) AS n_transactions,
       CAST(coalesce(sum(c) FILTER (WHERE code_departement IS NULL OR code_departement <> {_DEPARTMENT}), 0) AS BIGINT)
         AS n_other_department,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM (SELECT *, count(*) AS c FROM mutations GROUP BY ALL) d
GROUP BY _source_file"""

LANDING_BY_RELEASE_SQL = f"""WITH r AS (SELECT {_RELEASE} AS release, id_mutation, code_departement, _ingested_at,
                  {q.iso_date('date_mutation')} AS d FROM mutations),
s AS (SELECT release, count(*) AS n_rows, count(DISTINCT id_mutation) AS n_transactions,
             count(DISTINCT code_departement) AS n_departments, min(_ingested_at) AS first_ingested_at,
             max(_ingested_at) AS last_ingested_at, min(d) AS min_date, max(d) AS max_date
      FROM r GROUP BY release),
p AS (SELECT release, lag(max_date) OVER (ORDER BY first_ingested_at, release) AS prev_max,
             row_number() OVER (ORDER BY first_ingested_at, release) AS pos FROM s)
SELECT s.release, s.n_rows, s.n_transactions, s.n_departments, s.first_ingested_at, s.last_ingested_at,
       s.min_date, s.max_date,
       CASE WHEN p.pos = 1 THEN NULL
            ELSE (SELECT count(*) FROM r WHERE r.release = s.release AND r.d <= p.prev_max) END AS n_late
FROM s JOIN p ON p.release = s.release"""

_LINE_TEXT = ["id_mutation", "date_mutation", "numero_disposition", "nature_mutation", "adresse_numero",
              "adresse_suffixe", "adresse_nom_voie", "adresse_code_voie", "code_postal", "code_commune",
              "nom_commune", "code_departement", "id_parcelle", "type_local", "longitude", "latitude"]
_LINE_KEYS = _LINE_TEXT + [p + c for c in LINE_NUMERIC for p in ("n_", "t_")]
_LINES_SQL = f"""SELECT DISTINCT {", ".join(_LINE_TEXT)},
       {", ".join(f"{q.num(c)} AS n_{c}, CASE WHEN {q.num(c)} IS NULL THEN {c} END AS t_{c}" for c in LINE_NUMERIC)},
       release
FROM (SELECT {", ".join(f"{q.tok(c)} AS {c}" for c in _LINE_TEXT + LINE_NUMERIC)}, {_RELEASE} AS release
      FROM mutations) m"""

CROSS_RELEASE_REPEATS_SQL = f"""WITH l AS ({_LINES_SQL})
SELECT a.release AS release_a, b.release AS release_b, count(*) AS n_lines
FROM l a JOIN l b ON {" AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in _LINE_KEYS)} AND a.release < b.release
GROUP BY 1, 2"""

_OLD_SILVER_SQL = T.CLEAN_TRANSACTIONS_SQL.replace(
    "FROM mutations",
    f"FROM (SELECT * FROM mutations WHERE {_RELEASE} <> (SELECT max({_RELEASE}) FROM mutations)) mm")
_SILVER_KEY = T.SILVER_COLUMNS

SILVER_REFRESH_DIFF_SQL = f"""WITH o AS (SELECT *, count(*) AS c FROM ({_OLD_SILVER_SQL}) x GROUP BY ALL),
n AS (SELECT *, count(*) AS c FROM ({T.CLEAN_TRANSACTIONS_SQL}) x GROUP BY ALL),
j AS (SELECT coalesce(n.Arrondissement, o.Arrondissement) AS Arrondissement,
             coalesce(n.annee_mutation, o.annee_mutation) AS annee_mutation,
             n.Arrondissement IS NULL AND n.c IS NULL AS only_old,
             coalesce(o.c, 0) AS oc, coalesce(n.c, 0) AS nc
      FROM n FULL OUTER JOIN o ON {" AND ".join(f"n.{k} IS NOT DISTINCT FROM o.{k}" for k in _SILVER_KEY)})
SELECT Arrondissement, annee_mutation, CAST(sum(oc) AS BIGINT) AS n_old, CAST(sum(nc) AS BIGINT) AS n_new,
       CAST(sum(greatest(nc - oc, 0)) AS BIGINT) AS n_added, CAST(sum(greatest(oc - nc, 0)) AS BIGINT) AS n_removed
FROM j GROUP BY 1, 2
HAVING sum(greatest(nc - oc, 0)) > 0 OR sum(greatest(oc - nc, 0)) > 0"""
