"""Silver tables on shared storage: complete-or-nothing replacement without deleting anything.

A table is a folder.  Each write lands a new version in its own sub-folder
(``_versions/v=<version>``) with Spark's normal job commit, and only then appends a
one-line commit record to ``_commits``.  Readers open the newest committed
version, so they see either the previous complete table or the new complete
one, never a partial write.  A job stopped midway leaves an uncommitted
version folder that no reader ever opens; the next run needs no cleanup.
Old versions stay in place (retention is a storage policy, not the job's).

Only Spark's reader and writer are used, so the same code runs on a local
folder, HDFS or an object store.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
VERSIONS = "_versions"

# Options that make a CSV round trip exact: header line, empty field for null,
# quotes doubled inside quoted fields, leading and trailing spaces kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# On read, an unquoted empty field is null and a quoted empty field ("") is
# the empty string; the null marker is a character that text never holds.
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def new_version() -> str:
    """A version name that sorts by creation time and is unique across writers."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:12]}"


def version_path(table_dir: str, version: str) -> str:
    """Folder of one version; a reader of the table's folder itself sees no half-written or old version."""
    return f"{table_dir.rstrip('/')}/{VERSIONS}/v={version}"


def _commit(spark: SparkSession, table_dir: str, version: str, n_rows: int | None, fmt: str) -> None:
    record = spark.createDataFrame([(version, fmt, n_rows)], "version STRING, format STRING, n_rows BIGINT")
    record.coalesce(1).write.mode("append").json(f"{table_dir.rstrip('/')}/{COMMITS}")


def write_table(df: DataFrame, table_dir: str, fmt: str = "csv", version: str | None = None) -> tuple[str, int]:
    """Write ``df`` as a new version of the table and commit it; returns (version, rows written).

    The rows are counted during the write itself, so the data is not read
    twice.  If the write fails nothing is committed.
    """
    spark = df.sparkSession
    version = version or new_version()
    path = version_path(table_dir, version)
    obs = Observation(f"rows_{version.replace('-', '_')}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("__rows")).write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
    n_rows = int(obs.get["__rows"])
    _commit(spark, table_dir, version, n_rows, fmt)
    return version, n_rows


def committed_versions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The commit records of a table, or None when it has never been committed."""
    try:
        return spark.read.schema("version STRING, format STRING, n_rows BIGINT").json(
            f"{table_dir.rstrip('/')}/{COMMITS}")
    except AnalysisException:
        return None


def read_all_versions(spark: SparkSession, table_dir: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Every committed version of a table of appended parts, as one table (empty when there is none)."""
    commits = committed_versions(spark, table_dir)
    versions = [] if commits is None else sorted(r["version"] for r in commits.select("version").distinct().collect())
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load([version_path(table_dir, v) for v in versions])


def latest_version(spark: SparkSession, table_dir: str) -> tuple[str, str, int] | None:
    """(version, format, rows) of the newest committed version, or None."""
    commits = committed_versions(spark, table_dir)
    if commits is None:
        return None
    try:
        row = commits.orderBy(F.desc("version")).limit(1).collect()
    except AnalysisException:
        return None
    if not row:
        return None
    return row[0]["version"], row[0]["format"], row[0]["n_rows"]


def read_version(spark: SparkSession, table_dir: str, version: str, schema: str, fmt: str = "csv") -> DataFrame:
    path = version_path(table_dir, version)
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return spark.read.schema(schema).format(fmt).load(path)


def read_latest(spark: SparkSession, table_dir: str, schema: str) -> DataFrame | None:
    """The newest complete version of a table, or None when none was committed."""
    latest = latest_version(spark, table_dir)
    if latest is None:
        return None
    version, fmt, _ = latest
    return read_version(spark, table_dir, version, schema, fmt)
