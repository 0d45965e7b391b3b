"""Row expansion that stays spread over tasks even for very large counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 4096


def repeat_rows(df: DataFrame, times: str, chunk: int = CHUNK) -> DataFrame:
    """Each row repeated ``times`` times (none when ``times`` <= 0); ``times`` is dropped.

    The repetition is built in two bounded steps: a row first becomes one
    row per chunk of at most ``chunk`` copies, the chunk rows are hashed
    over tasks by chunk number and row, and only then is each chunk exploded.  No array
    longer than ``chunk`` is ever built and one huge count does not land in
    a single task.
    """
    t = F.col(times)
    chunks = df.where(t > 0).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((t - 1) / F.lit(chunk)).cast("long"))))
    chunks = chunks.withColumn("__size", F.least(F.lit(chunk).cast("long"), t - F.col("__chunk") * F.lit(chunk)))
    spread = chunks.repartition(F.col("__chunk"), *[F.col("`" + c + "`") for c in df.columns])
    return (spread.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__size"))))
            .drop("__chunk", "__size", "__copy", times))
