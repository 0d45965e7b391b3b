"""Building and refreshing the silver tables on shared storage.

Each dataset is written as a new complete version of its table and then
committed (``cadastra.sources.tables``), so a failed or stopped run leaves
the previous silver table whole and a rerun needs no cleanup.  The refresh
runs both datasets independently: a failure of one is reported and does not
stop the other.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.cleaning import copy_key_names, quoted
from cadastra.operators.pinning import pin
from cadastra.plans import audit as A
from cadastra.plans import housing as H
from cadastra.plans import transactions as T
from cadastra.plans.market import CENSUS_COUNTS, typed_census
from cadastra.settings import area_key, lake_path, posix_path
from cadastra.sources.bronze import HOUSING, MUTATIONS, read_csv_text, read_table
from cadastra.sources.census import COMMUNE, labelled_figures, read_census_zip
from cadastra.sources.landing import land_sources
from cadastra.sources.tables import (
    read_all_versions,
    read_latest,
    read_version,
    write_table,
)
from cadastra.functions import district_suffix_or_null, release_of, to_number

log = logging.getLogger(__name__)

REPORT_SCHEMA = "dataset STRING, status STRING, n_rows BIGINT, error STRING"
LOAD_FAILURES = ("PATH_NOT_FOUND", "FAILED_READ_FILE", "UNRESOLVED_COLUMN", "UNABLE_TO_INFER_SCHEMA",
                 "FileNotFoundException", "FileNotFoundError", "BadZipFile", "EOFException", "ZipException", "not in GZIP format")


class InvalidDistrictCodes(ValueError):
    """Kept transaction rows carry commune codes without a two-digit district suffix."""


def classify_failure(error: BaseException) -> str:
    """'load_failed' for a missing or unreadable input or a missing column, else 'failed'."""
    condition = ""
    get = getattr(error, "getCondition", None) or getattr(error, "getErrorClass", None)
    if get is not None:
        try:
            condition = get() or ""
        except Exception:
            condition = ""
    text = f"{condition} {type(error).__name__} {error}"
    return "load_failed" if any(marker in text for marker in LOAD_FAILURES) else "failed"


def silver_root(spark: SparkSession, bronze_dir: str) -> str:
    """The default silver folder for a bronze area."""
    return lake_path(spark, area_key(bronze_dir), "silver")


def quarantine_root(spark: SparkSession, bronze_dir: str) -> str:
    """The default quarantine folder for a bronze area, next to its silver folder."""
    return lake_path(spark, area_key(bronze_dir), "quarantine")


def publishable_transactions(bronze: DataFrame) -> DataFrame:
    """The silver rows, once no row to keep has a commune code without a two-digit district suffix.

    The check is a filter over the lines in scope, without a shuffle, and
    runs before anything is written.
    """
    scoped = T.normalize_nulls(T.single_lot_sales(T.transaction_text(bronze)), T.TRANSACTION_COLUMNS)
    priced = scoped.where(to_number(quoted("valeur_fonciere")).isNotNull() & to_number(quoted("surface_reelle_bati")).isNotNull())
    code = F.coalesce(quoted("code_commune"), F.lit("NULL"))
    bad = priced.where(district_suffix_or_null(quoted("code_commune")).isNull()).agg(
        F.count(F.lit(1)).alias("n"), F.min(code).alias("first"), F.max(code).alias("last")).first()
    if bad["n"]:
        raise InvalidDistrictCodes(f"{bad['n']} lines to keep have a commune code without a two-digit district suffix "
                                   f"(from {bad['first']!r} to {bad['last']!r})")
    return T.clean_transaction_rows(bronze)


def _run(dataset: str, build: Callable[[], DataFrame], target: str, fmt: str = "csv") -> tuple:
    try:
        _, n = write_table(build(), target, fmt)
        return dataset, "ok", n, None
    except Exception as error:  # every failure becomes a status row; the other dataset still runs
        return dataset, classify_failure(error), None, f"{type(error).__name__}: {error}"


def refresh_silver_tables(spark: SparkSession, bronze_dir: str | None, root: str | None = None,
                          load_transactions: Callable[[], DataFrame] | None = None,
                          load_housing: Callable[[], DataFrame] | None = None,
                          housing_columns: tuple[str, str] = (H.DISTRICT, H.DWELLINGS), skip: tuple[str, ...] = ()) -> DataFrame:
    """Rebuild both silver tables; one status row per dataset.

    By default the inputs are the bronze area's Parquet tables.  Loaders
    can read landed CSV files instead (``cadastra.sources.bronze.read_csv_text``);
    ``housing_columns`` then names the district and dwellings columns of the
    export.  A read error, whether raised by the loader or by the first job
    reading the files (a truncated gzip), reports ``load_failed``.  Datasets
    named in ``skip`` are left alone.
    """
    if root is None:
        if bronze_dir is None:
            raise ValueError("give a silver root when no bronze area is given")
        root = silver_root(spark, bronze_dir)
    read_tx = load_transactions or (lambda: read_table(spark, bronze_dir, MUTATIONS))
    read_ho = load_housing or (lambda: read_table(spark, bronze_dir, HOUSING))

    def transactions() -> DataFrame:
        return publishable_transactions(read_tx())

    def housing() -> DataFrame:
        return H.clean_housing_rows(read_ho(), *housing_columns)

    builds = {"transactions": transactions, "social_housing": housing}
    rows = [_run(dataset, build, f"{root}/{dataset}") for dataset, build in builds.items() if dataset not in skip]
    if not all(r[1] == "ok" and r[2] for r in rows):
        log.warning("silver tables not ready for aggregation: %s", [(r[0], r[1], r[2]) for r in rows])
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def readiness(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """One row: row counts of both cleaned tables (null when failed) and whether both have rows."""
    def count(build: Callable[[], DataFrame], forced: str) -> int | None:
        try:
            return build().agg(F.count_if(F.col(forced).isNull()), F.count(F.lit(1))).collect()[0][1]
        except Exception:
            return None

    t = count(lambda: T.clean_transaction_rows(read_table(spark, bronze_dir, MUTATIONS)), "Arrondissement")
    h = count(lambda: H.clean_housing_rows(read_table(spark, bronze_dir, HOUSING)), "Arrondissement")
    ready = bool(t and h)
    if not ready:
        log.warning("silver tables not ready for aggregation: transactions=%s social_housing=%s", t, h)
    return spark.createDataFrame([(ready, t, h)], "ready BOOLEAN, transactions_rows BIGINT, social_housing_rows BIGINT")


def _written(spark: SparkSession, df: DataFrame, table: str, schema: str, fmt: str = "csv") -> DataFrame:
    version, _ = write_table(df, table, fmt)
    return read_version(spark, table, version, schema, fmt)


# ---------------------------------------------------------------- queries

def refresh_silver(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rebuild both silver tables, each guarded, and report status and rows written."""
    return refresh_silver_tables(spark, bronze_dir)


def silver_readiness(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Whether both silver tables were built and hold rows."""
    return readiness(spark, bronze_dir)


def clean_transactions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Run the transactions job: write the silver CSV and return the rows as written."""
    rows = publishable_transactions(read_table(spark, bronze_dir, MUTATIONS))
    return _written(spark, rows, f"{silver_root(spark, bronze_dir)}/transactions", T.SILVER_SCHEMA)


def clean_social_housing(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Run the social housing job: write the silver CSV and return the rows as written."""
    rows = H.clean_housing_rows(read_table(spark, bronze_dir, HOUSING))
    return _written(spark, rows, f"{silver_root(spark, bronze_dir)}/social_housing", H.SILVER_SCHEMA)


def clean_transactions_national(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Run the cleaning for every department: write the national silver table and return it."""
    rows = T.national_transaction_rows(read_table(spark, bronze_dir, MUTATIONS))
    schema = ("code_departement STRING, code_commune STRING, annee_mutation INT, prix_m2 DOUBLE, "
              "type_local STRING, nombre_pieces_principales INT")
    return _written(spark, rows, f"{silver_root(spark, bronze_dir)}/transactions_national", schema, "parquet")


def write_silver_csv(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Write the transactions silver rows as CSV and read them back."""
    rows = T.clean_transaction_rows(read_table(spark, bronze_dir, MUTATIONS))
    return _written(spark, rows, f"{silver_root(spark, bronze_dir)}/transactions_csv", T.SILVER_SCHEMA)


def transactions_rejects(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Quarantine every dropped transaction row with its reason; the table is written next to silver."""
    rows = A.transaction_reject_rows(read_table(spark, bronze_dir, MUTATIONS))
    schema = ("reason STRING, code_departement STRING, code_commune STRING, date_mutation STRING, "
              "nature_mutation STRING, type_local STRING, nombre_lots DOUBLE, surface_reelle_bati DOUBLE, "
              "valeur_fonciere DOUBLE, nombre_pieces_principales DOUBLE")
    return _written(spark, rows, f"{quarantine_root(spark, bronze_dir)}/transactions", schema, "parquet")


def housing_rejects(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Quarantine every dropped social housing record with its reason, written next to silver."""
    rows = H.housing_reject_rows(read_table(spark, bronze_dir, HOUSING))
    schema = "reason STRING, identifiant_livraison BIGINT, arrondissement STRING"
    return _written(spark, rows, f"{quarantine_root(spark, bronze_dir)}/social_housing", schema, "parquet")


def restart_silver_refresh(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rerun the refresh (safe after a stop at any point) and return the transactions silver table."""
    root = silver_root(spark, bronze_dir)
    failed = [f"{r.dataset}: {r.status} ({r.error})" for r in refresh_silver_tables(spark, bronze_dir, root).collect() if r.status != "ok"]
    if failed:
        raise RuntimeError("the silver refresh failed; " + "; ".join(failed))
    return read_latest(spark, f"{root}/transactions", T.SILVER_SCHEMA)


# ---------------------------------------------------------------- release merge

MERGE_KEYS = copy_key_names(T.TRANSACTION_COLUMNS, T.TRANSACTION_NUMERIC)
DELTA_KEYS = [f"key{k}" if k.startswith("__") else f"key__{k}" for k in MERGE_KEYS]
MERGE_SCHEMA = ", ".join(
    [f"`{d}` {'DOUBLE' if k.startswith('__num_') else 'STRING'}" for k, d in zip(MERGE_KEYS, DELTA_KEYS)]
    + ["release STRING", "Arrondissement INT", "annee_mutation INT", "prix_m2 DOUBLE", "type_local STRING",
       "nombre_pieces_principales INT"])


FILES_SCHEMA = "source_file STRING, landed TIMESTAMP, n_lines BIGINT"


def merged_deltas(spark: SparkSession, table: str) -> DataFrame:
    """Every committed delta of a merged silver table (keys, release and silver columns)."""
    return read_all_versions(spark, table, MERGE_SCHEMA)


def files_to_merge(spark: SparkSession, bronze: DataFrame, table: str) -> DataFrame:
    """Landed files that are new, or were landed again, since the last merge: source_file, landed, n_lines.

    Only the file names and landing times of the lines are read.
    """
    landed = bronze.groupBy(quoted("_source_file").alias("source_file")).agg(
        F.max("_ingested_at").cast("timestamp").alias("landed"), F.count(F.lit(1)).alias("n_lines"))
    done = read_all_versions(spark, f"{table}_files", FILES_SCHEMA)
    same = [landed[c].eqNullSafe(done[c]) for c in ("source_file", "landed", "n_lines")]
    return landed.join(done, same, "left_anti")


def merge_lines(spark: SparkSession, lines: DataFrame, release: str | None, table: str) -> int:
    """Append the silver rows of some lines that no earlier merge has seen; returns rows added.

    The delta holds the duplicate key of each new row, so the record of seen
    rows and the silver rows are committed together: a stop before the
    commit leaves nothing behind, and a repeated merge adds nothing.
    """
    scoped = T.single_lot_sales(T.transaction_text(lines))
    classes = T.collapsed_transactions(T.normalize_nulls(scoped, T.TRANSACTION_COLUMNS), None)
    seen_keys = merged_deltas(spark, table).select(*[quoted(d).alias(f"__seen{i}") for i, d in enumerate(DELTA_KEYS)])
    cond = [quoted(k).eqNullSafe(F.col(f"__seen{i}")) for i, k in enumerate(MERGE_KEYS)]
    priced = T.priced_classes(classes.join(seen_keys, cond, "left_anti"))
    out = priced.select(*[quoted(k).alias(d) for k, d in zip(MERGE_KEYS, DELTA_KEYS)],
                        F.lit(release).cast("string").alias("release"), *T.silver_columns())
    _, n = write_table(out, table, "parquet")
    return n


def merge_release(spark: SparkSession, bronze: DataFrame, release: str | None, table: str) -> int:
    """Merge the lines of one release (None: lines whose file names no release); returns rows added."""
    return merge_lines(spark, bronze.where(release_of(quoted("_source_file")).eqNullSafe(F.lit(release).cast("string"))), release, table)


def merge_releases(spark: SparkSession, bronze_dir: str, table: str | None = None) -> DataFrame:
    """Merge what was landed since the last call, oldest release first, and return the merged silver rows.

    Files are recorded after their rows are committed, with their landing
    time and size: a file that is landed again with more lines is merged
    again, and after a stop in between, its rows are known and add nothing.
    """
    table = table or f"{silver_root(spark, bronze_dir)}/transactions_merged"
    bronze = read_table(spark, bronze_dir, MUTATIONS)
    waiting = pin(files_to_merge(spark, bronze, table).withColumn("release", release_of(quoted("source_file"))))
    releases = [r["release"] for r in waiting.select("release").distinct().collect()]
    for release in sorted(releases, key=lambda r: (r is None, r)):
        files = waiting.where(F.col("release").eqNullSafe(F.lit(release).cast("string"))).drop("release")
        lines = bronze.join(files, quoted("_source_file").eqNullSafe(F.col("source_file")), "left_semi")
        merge_lines(spark, lines, release, table)
        write_table(files, f"{table}_files", "parquet")
    return merged_deltas(spark, table).select(*T.SILVER_COLUMNS)


def merge_release_into_silver(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Merge the landed releases one after another into silver, never adding a seen row twice."""
    return merge_releases(spark, bronze_dir)


#: Header names of the raw social housing export.
RAW_HOUSING = ("Arrondissement", "Nombre total de logements financés")

LANDED_SCHEMA = "dataset STRING, status STRING, n_files BIGINT, n_read BIGINT, n_written BIGINT, error STRING"

#: Manifest sources by the dataset that they bring.
DATASETS = {"transactions": "dvf", "social_housing": "logement_sociaux", "census": "insee_logement"}


def dealt_out(rows: DataFrame) -> DataFrame:
    """``rows`` spread evenly over the shuffle partitions.

    One task reads a whole landed file, however large; copies collapsed in
    that task would keep all its different rows in memory at once.
    """
    return rows.repartition(F.monotonically_increasing_id())


def clean_landed_files(spark: SparkSession, files: dict[str, list[str]], root: str) -> DataFrame:
    """Build the silver tables and the census table from landed files alone; one status row per dataset.

    ``files`` names the landed files of 'transactions' (comma-separated,
    gzip), 'social_housing' (semicolon-separated) and 'census' (zips of
    semicolon-separated files).  A dataset that fails, also because one of its
    files is missing, keeps its old table and stops no other.
    """
    def transactions() -> tuple[DataFrame, DataFrame, str]:
        lines = read_csv_text(spark, files["transactions"], columns=T.TRANSACTION_COLUMNS)
        return lines, publishable_transactions(dealt_out(T.single_lot_sales(lines))), "csv"

    def social_housing() -> tuple[DataFrame, DataFrame, str]:
        records = read_csv_text(spark, files["social_housing"], sep=";")
        return records, H.clean_housing_rows(dealt_out(records), *RAW_HOUSING), "csv"

    def census() -> tuple[DataFrame, DataFrame, str]:
        communes = read_census_zip(spark, files["census"], f"{root}/_census_files", columns=[*COMMUNE, *CENSUS_COUNTS])
        return communes, typed_census(communes), "parquet"

    rows = []
    for build in (transactions, social_housing, census):
        dataset = build.__name__
        n_files = len(files.get(dataset, []))
        try:
            if not n_files:
                raise FileNotFoundError(f"no landed file for {dataset}")
            read, table, fmt = build()
            n_read = read.count()
            _, n_written = write_table(table, f"{root}/{dataset}", fmt)
            rows.append((dataset, "ok", n_files, n_read, n_written, None))
        except Exception as error:  # every failure becomes a status row
            log.warning("%s could not be built from its landed files: %s", dataset, error)
            rows.append((dataset, classify_failure(error), n_files, None, None, f"{type(error).__name__}: {error}"))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


FIGURES_SCHEMA = "CODGEO STRING, LIBGEO STRING, variable STRING, libelle STRING, valeur DOUBLE"


def publish_census_figures(spark: SparkSession, archives: list[str], root: str) -> DataFrame:
    """Write the labelled figures of landed census archives as a table below ``root`` and return it as written."""
    figures = labelled_figures(spark, archives, f"{root}/_census_files")
    return _written(spark, figures, f"{root}/census_figures", FIGURES_SCHEMA, "parquet")


def bronze_to_silver_run(spark: SparkSession, bronze_dir: str, bronze_root: str | None = None) -> DataFrame:
    """Scheduled run: land every enabled source, then refresh silver from what was landed; one report of both stages.

    A dataset whose file is in the landing area, from this run or an earlier
    one, is built from that file; the others are built from the bronze
    area's tables.
    """
    landed = land_sources(spark, bronze_dir, bronze_root)
    paths = {r["source_key"]: r["path"] for r in landed.collect()}
    found = {d: [paths[k]] for d, k in DATASETS.items() if k in paths and os.path.exists(posix_path(paths[k]))}
    root = silver_root(spark, bronze_dir)
    built = [] if not found else [r for r in clean_landed_files(spark, found, root).collect() if r["dataset"] in found]
    refreshed = [(r["dataset"], r["status"], r["n_written"], r["error"]) for r in built]
    if not {"transactions", "social_housing"} <= set(found):
        refreshed += [tuple(r) for r in refresh_silver_tables(spark, bronze_dir, root, skip=tuple(found)).collect()]
    report = spark.createDataFrame(refreshed, REPORT_SCHEMA)
    return landed.select(F.lit("landing").alias("stage"), F.col("source_key").alias("name"), "status",
                         F.col("n_bytes").alias("n"), "error").unionByName(
        report.select(F.lit("silver").alias("stage"), F.col("dataset").alias("name"), "status", F.col("n_rows").alias("n"), "error"))


# ---------------------------------------------------------------- the result in plain SQL

REFRESH_SILVER_SQL = f"""SELECT 'transactions' AS dataset, 'ok' AS status, count(*) AS n_rows, CAST(NULL AS VARCHAR) AS error
FROM ({T.CLEAN_TRANSACTIONS_SQL}) t
UNION ALL
SELECT 'social_housing', 'ok', count(*), CAST(NULL AS VARCHAR) FROM ({H.CLEAN_SOCIAL_HOUSING_SQL}) h"""

SILVER_READINESS_SQL = f"""SELECT t.n > 0 AND h.n > 0 AS ready, t.n AS transactions_rows, h.n AS social_housing_rows
FROM (SELECT count(*) AS n FROM ({T.CLEAN_TRANSACTIONS_SQL}) x) t,
     (SELECT count(*) AS n FROM ({H.CLEAN_SOCIAL_HOUSING_SQL}) y) h"""
