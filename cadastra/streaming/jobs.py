"""Streaming versions of the bronze and silver jobs (Structured Streaming).

Bronze tables are read as streams of arriving files.  Each job keeps its
checkpoint (offsets, the set of files already read, operator state) under
the lake folder of its bronze area, so a restart resumes without loss and
without counting twice, and a file already read is never read again.

- Appending jobs (bronze lines, silver rows) write through Spark's file sink,
  whose commit log makes every micro-batch exactly-once for readers.
- Running aggregates are kept in update mode and written as a changes table
  (``cadastra.streaming.changes``).

Duplicates are judged across the whole stream: de-duplication keeps every
key ever seen in state and no watermark drops late rows, as the cleaning
rules require.  For large streams use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state on
local disk of the executors instead of the JVM heap.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions import integral_value, is_finite, to_number
from cadastra.operators.cleaning import (
    copy_key_names,
    normalize_nulls,
    numeric_value,
    quoted,
    with_copy_keys,
)
from cadastra.plans import audit as A
from cadastra.plans import housing as H
from cadastra.plans import transactions as T
from cadastra.settings import area_key, lake_path
from cadastra.sources.bronze import HOUSING, MUTATIONS, read_table_stream
from cadastra.streaming.changes import append_changes, current_rows

TX_KEYS = copy_key_names(T.TRANSACTION_COLUMNS, T.TRANSACTION_NUMERIC)


def stream_folder(spark: SparkSession, bronze_dir: str, name: str) -> str:
    """Folder of one streaming job of a bronze area (its output and its checkpoint)."""
    return lake_path(spark, area_key(bronze_dir), "streams", name)


def run_to_end(query_builder, checkpoint: str) -> None:
    """Start a stream that processes everything available, then wait for it to stop."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows committed by a file sink (its commit log hides files of unfinished batches)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- stream transforms

def transaction_lines(stream: DataFrame) -> DataFrame:
    """The nine text columns plus landing columns, with the text schema enforced."""
    return stream.select(*[quoted(c).cast("string").alias(c) for c in T.TRANSACTION_COLUMNS + ["_source_file"]],
                         quoted("_ingested_at").cast("timestamp_ntz").alias("_ingested_at"))


def streamed_silver(stream: DataFrame) -> DataFrame:
    """Transactions silver rows of a stream, duplicates judged against every earlier row."""
    scoped = T.single_lot_sales(T.transaction_text(stream))
    keyed = with_copy_keys(normalize_nulls(scoped, T.TRANSACTION_COLUMNS), T.TRANSACTION_NUMERIC)
    firsts = keyed.dropDuplicates(TX_KEYS)
    return T.priced_classes(firsts).select(*T.silver_columns())


def streamed_housing_silver(stream: DataFrame) -> DataFrame:
    """Social housing silver rows of a stream, each distinct record once across the stream."""
    rows = normalize_nulls(stream)
    in_paris = rows.where(H.district_of(to_number(quoted(H.DISTRICT))).isNotNull())
    keyed = with_copy_keys(in_paris, H.HOUSING_NUMERIC)
    firsts = keyed.dropDuplicates(copy_key_names(rows.columns, H.HOUSING_NUMERIC))
    return firsts.select(
        H.district_of(numeric_value(H.DISTRICT)).alias("Arrondissement"),
        integral_value(numeric_value(H.DWELLINGS), "bigint").alias("nb_logmt_total_finance"),
    )


def class_counts(stream: DataFrame, columns: list[str], numeric: list[str]) -> DataFrame:
    """Running copy count of every duplicate class of a stream."""
    keyed = with_copy_keys(normalize_nulls(stream, None), numeric)
    keys = copy_key_names(columns, numeric)
    return keyed.groupBy(*[quoted(k) for k in keys]).agg(F.count(F.lit(1)).alias("n_copies"))


# ---------------------------------------------------------------- jobs

def stream_ingest_bronze_files(spark: SparkSession, bronze_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the lines of newly landed transaction files to a bronze table, each file once."""
    folder = stream_folder(spark, bronze_dir, "bronze_lines")
    lines = transaction_lines(read_table_stream(spark, bronze_dir, MUTATIONS, max_files_per_trigger))
    run_to_end(lines.writeStream.format("parquet").option("path", f"{folder}/table"), f"{folder}/checkpoint")
    schema = ", ".join(f"{c} STRING" for c in T.TRANSACTION_COLUMNS + ["_source_file"]) + ", _ingested_at TIMESTAMP_NTZ"
    return read_appended(spark, f"{folder}/table", schema)


def stream_clean_transactions(spark: SparkSession, bronze_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the transactions silver table current as bronze lines stream in."""
    folder = stream_folder(spark, bronze_dir, "transactions_silver")
    silver = streamed_silver(read_table_stream(spark, bronze_dir, MUTATIONS, max_files_per_trigger))
    run_to_end(silver.writeStream.format("parquet").option("path", f"{folder}/table"), f"{folder}/checkpoint")
    return read_appended(spark, f"{folder}/table", T.SILVER_SCHEMA)


def stream_clean_social_housing(spark: SparkSession, bronze_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the social housing silver table current as export records stream in."""
    folder = stream_folder(spark, bronze_dir, "social_housing_silver")
    silver = streamed_housing_silver(read_table_stream(spark, bronze_dir, HOUSING, max_files_per_trigger))
    run_to_end(silver.writeStream.format("parquet").option("path", f"{folder}/table"), f"{folder}/checkpoint")
    return read_appended(spark, f"{folder}/table", H.SILVER_SCHEMA)


def _transaction_classes(spark: SparkSession, bronze_dir: str, max_files: int | None) -> DataFrame:
    folder = stream_folder(spark, bronze_dir, "transaction_classes")
    stream = T.transaction_text(read_table_stream(spark, bronze_dir, MUTATIONS, max_files))
    counts = class_counts(stream, T.TRANSACTION_COLUMNS, T.TRANSACTION_NUMERIC)
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(append_changes(f"{folder}/changes")),
               f"{folder}/checkpoint")
    schema = ", ".join(f"`{k}` {'DOUBLE' if k.startswith('__num_') else 'STRING'}" for k in TX_KEYS) + ", n_copies BIGINT"
    return current_rows(spark, f"{folder}/changes", TX_KEYS, schema)


def _housing_classes(spark: SparkSession, bronze_dir: str, max_files: int | None) -> DataFrame:
    folder = stream_folder(spark, bronze_dir, "housing_classes")
    stream = read_table_stream(spark, bronze_dir, HOUSING, max_files)
    keys = copy_key_names(stream.columns, H.HOUSING_NUMERIC)
    counts = class_counts(stream, stream.columns, H.HOUSING_NUMERIC)
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(append_changes(f"{folder}/changes")),
               f"{folder}/checkpoint")
    types = {f.name: f.dataType.simpleString() for f in stream.schema.fields}
    schema = ", ".join(
        f"`{k}` {'DOUBLE' if k.startswith('__num_') else ('STRING' if k.startswith('__txt_') else types[k])}"
        for k in keys) + ", n_copies BIGINT"
    return current_rows(spark, f"{folder}/changes", keys, schema)


def stream_dedupe_transactions(spark: SparkSession, bronze_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of each class of repeated transaction rows, copies however late."""
    classes = _transaction_classes(spark, bronze_dir, max_files_per_trigger)
    return classes.select(*[quoted(c) for c in T.TRANSACTION_TEXT],
                          *[numeric_value(c).alias(c) for c in T.TRANSACTION_NUMERIC], "n_copies")


def stream_cleaning_audit(spark: SparkSession, bronze_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage counts of both cleaning jobs over their streamed inputs."""
    tx = _transaction_classes(spark, bronze_dir, max_files_per_trigger)
    ho = _housing_classes(spark, bronze_dir, max_files_per_trigger)
    t = tx.agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).cast("long").alias("loaded"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(A._in_scope()).alias("in_scope"),
        F.count_if(A._in_scope() & A._priced()).alias("final"))
    h = ho.agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).cast("long").alias("loaded"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(H.district_of(numeric_value(H.DISTRICT)).isNotNull()).alias("final"))
    dup = F.col("loaded") - F.col("distinct")
    ts = t.select(F.lit("transactions").alias("dataset"), F.array(
        A._stage("loaded", F.col("loaded")), A._stage("duplicates_removed", dup),
        A._stage("in_scope", F.col("in_scope")), A._stage("final", F.col("final"))).alias("s"))
    hs = h.select(F.lit("social_housing").alias("dataset"), F.array(
        A._stage("loaded", F.col("loaded")), A._stage("duplicates_removed", dup),
        A._stage("final", F.col("final"))).alias("s"))
    return ts.unionByName(hs).select("dataset", F.inline("s"))


def stream_price_m2_by_district_year(spark: SparkSession, bronze_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running sales counts and mean, min and max price per m² by district and year."""
    folder = stream_folder(spark, bronze_dir, "price_by_district_year")
    silver = streamed_silver(read_table_stream(spark, bronze_dir, MUTATIONS, max_files_per_trigger))
    finite = is_finite(F.col("prix_m2"))
    fp = F.when(finite, F.col("prix_m2"))
    stats = silver.groupBy("Arrondissement", "annee_mutation").agg(
        F.count(F.lit(1)).alias("n_sales"), F.count_if(finite).alias("n_priced"),
        F.sum(fp).alias("sum_prix_m2"), F.min(fp).alias("min_prix_m2"), F.max(fp).alias("max_prix_m2"))
    run_to_end(stats.writeStream.outputMode("update").foreachBatch(append_changes(f"{folder}/changes")),
               f"{folder}/checkpoint")
    schema = ("Arrondissement INT, annee_mutation INT, n_sales BIGINT, n_priced BIGINT, sum_prix_m2 DOUBLE, "
              "min_prix_m2 DOUBLE, max_prix_m2 DOUBLE")
    cur = current_rows(spark, f"{folder}/changes", ["Arrondissement", "annee_mutation"], schema)
    mean = F.when(F.col("n_priced") > 0, F.col("sum_prix_m2") / F.col("n_priced"))
    return cur.select("Arrondissement", "annee_mutation", "n_sales", "n_priced", mean.alias("mean_prix_m2"),
                      "min_prix_m2", "max_prix_m2")


def stream_rows_per_ingest_hour(spark: SparkSession, bronze_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze lines per landing hour and department, no line dropped as late."""
    folder = stream_folder(spark, bronze_dir, "rows_per_ingest_hour")
    stream = read_table_stream(spark, bronze_dir, MUTATIONS, max_files_per_trigger)
    paris_sale = (quoted("code_departement") == F.lit(T.PARIS)) & (quoted("nature_mutation") == F.lit(T.SALE))
    counts = stream.groupBy(F.window("_ingested_at", "1 hour").alias("__w"), "code_departement").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.coalesce(paris_sale, F.lit(False))).alias("n_paris_sales")
    ).select(F.col("__w.start").alias("window_start"), "code_departement", "n_rows", "n_paris_sales")
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(append_changes(f"{folder}/changes")),
               f"{folder}/checkpoint")
    schema = "window_start TIMESTAMP_NTZ, code_departement STRING, n_rows BIGINT, n_paris_sales BIGINT"
    return current_rows(spark, f"{folder}/changes", ["window_start", "code_departement"], schema)


# ---------------------------------------------------------------- the result in plain SQL

STREAM_INGEST_BRONZE_FILES_SQL = ("SELECT " + ", ".join(T.TRANSACTION_COLUMNS)
                                  + ", _source_file, _ingested_at FROM mutations")

STREAM_ROWS_PER_INGEST_HOUR_SQL = """SELECT time_bucket(INTERVAL 1 HOUR, _ingested_at) AS window_start, code_departement,
       count(*) AS n_rows,
       count(*) FILTER (WHERE code_departement = '75' AND nature_mutation = 'Vente') AS n_paris_sales
FROM mutations GROUP BY 1, 2"""
