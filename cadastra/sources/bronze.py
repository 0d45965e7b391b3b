"""Reading the bronze area.

A bronze area is a folder of landed tables.  Each table is either a Parquet
table (file or folder) named ``<table>.parquet`` or the raw landed CSV files
read with the readers below.  Everything is read lazily; nothing is pulled to
the driver.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from cadastra.operators.cleaning import select_text_columns

# The functions of this module run inside Python tasks; they are shipped by
# value so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MUTATIONS = "mutations"
HOUSING = "logements_finances"
CENSUS = "recensement_logement"
MANIFEST = "source_manifest"
PERMITS = "permis_construire"
RENTS = "loyers_reference"


def table_path(bronze_dir: str, table: str) -> str:
    """Location of a landed Parquet table inside a bronze area."""
    return f"{bronze_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, bronze_dir: str, table: str) -> DataFrame:
    """A landed Parquet table of the bronze area."""
    return spark.read.parquet(table_path(bronze_dir, table))


def csv_headers(spark: SparkSession, path: str | list[str], sep: str = ",") -> dict[str, tuple[str, ...]]:
    """The column names in the header of each CSV file, by its path; a file without lines has none.

    One Spark job reads them all, and no more than the first lines of a file:
    every file begins a task of its own, which stops after its header.
    """
    session = spark.newSession()  # its settings apply to this scan alone
    session.conf.set("spark.sql.files.openCostInBytes", session.conf.get("spark.sql.files.maxPartitionBytes"))
    text = session.read.text(path)
    lines = text.selectExpr("input_file_name() AS file", "_metadata.file_block_start AS start", "value")

    def first_record(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next((b for b in batches if len(b)), None)
        if batch is not None and batch["start"][0] == 0:
            record = next((r for r in csv.reader((line + "\n" for line in batch["value"]), delimiter=sep) if r), [])
            yield pd.DataFrame({"file": batch["file"][:1], "header": [[name.lstrip("\ufeff") for name in record]]})

    found = {unquote(r["file"]): tuple(r["header"]) for r in lines.mapInPandas(first_record, "file STRING, header ARRAY<STRING>").collect()}
    return {file: found.get(file, ()) for file in sorted(unquote(f) for f in text.inputFiles())}


def read_csv_text(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ",",
    columns: Sequence[str] | None = None,
    multi_line: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read landed CSV files with a header, every field as text.

    Quoted fields may hold the separator, doubled quotes and line breaks
    (``multiLine``; set it off for large plain files so they can be split).
    Gzip is recognised from the ``.gz`` suffix.  A UTF-8 byte-order mark in
    front of the header is not part of the first column name.  When
    ``columns`` is given they are selected by header name, in that order,
    and a missing one fails the load.

    Each file's own header names its columns: files whose headers differ in
    order are read apart and put together by name, and without ``columns``,
    files with other columns fail the load.
    """
    def read(files: str | list[str]) -> DataFrame:
        df = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
              .option("escape", '"').option("multiLine", multi_line).option("mode", mode)
              .option("inferSchema", False).option("encoding", "UTF-8").csv(files))
        first = df.columns[0] if df.columns else None
        return df.withColumnRenamed(first, first.lstrip("\ufeff")) if first is not None and first.startswith("\ufeff") else df

    whole = read(path)
    by_header: dict[tuple[str, ...], list[str]] = {}
    if len(whole.inputFiles()) > 1:
        for file, header in csv_headers(spark, path, sep).items():
            by_header.setdefault(header, []).append(file)
    parts = [whole] if len(by_header) < 2 else [read(group) for group in by_header.values()]
    if columns is not None:
        parts = [select_text_columns(part, columns) for part in parts]
    return reduce(DataFrame.unionByName, parts)


def stream_glob(path: str) -> str:
    """A path usable by a file stream source: a folder, a glob, or one file made a glob."""
    if any(ch in path for ch in "*?[{"):
        return path
    head, last = path.rstrip("/").rsplit("/", 1) if "/" in path else ("", path)
    if "." not in last:
        return path
    glob = last[:-1] + "[" + last[-1] + "]"
    return f"{head}/{glob}" if head else glob


def read_table_stream(spark: SparkSession, bronze_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed Parquet table read as a stream of arriving files, with the batch schema enforced."""
    path = table_path(bronze_dir, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))
