"""An exactly-once table of running aggregates fed by a streaming query in update mode.

Each micro-batch appends the rows it updated, tagged with the batch id.  The
current table is, per key, the row of the highest batch id.  A micro-batch
re-run after a restart writes the same rows under the same id again, which
the reader collapses, so the result never counts twice.  Nothing is ever
deleted or overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "__batch"


def append_changes(path: str):
    """A ``foreachBatch`` function appending each batch's updated rows to ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The latest row of each key in a changes table (an empty table when nothing was written yet)."""
    try:
        changes = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    latest = changes.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        F.max_by(F.struct(*[F.col(f"`{v}`") for v in values]), F.col(BATCH)).alias("__v"))
    return latest.select(*[F.col(f"`{k}`") for k in keys], *[F.col(f"__v.`{v}`").alias(v) for v in values])
