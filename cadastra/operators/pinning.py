"""Pinning a computed table with a reliable checkpoint.

Some intermediate results depend on the order in which rows arrive (an
approximate quantile sketch, the partition number of a row after a sampled
range partitioning).  If an executor is lost and such a result is computed
again, two consumers could see different values.  Writing it once to the
cluster's checkpoint folder (``spark.checkpoint.dir``) fixes it for every
consumer and every retry, and cuts the lineage behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def pin(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder and read back from there."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; pinned tables are written there")
    return df.checkpoint(eager=True)
