"""The documents table and small helpers that every corpus operator shares."""

from __future__ import annotations

import base64
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, area: str) -> DataFrame:
    """The ``documents`` table of an area: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{area.rstrip('/')}/documents.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Frees the shuffle files of a query as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` and free its shuffle files.

    Otherwise they stay on the executors' disks until Spark's driver collects
    garbage, and a job of many steps holds those of all steps at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below the checkpoint folder, and read back from there.

    Later steps and repeated tasks all see the same rows, the plan behind them is
    cut off, and the next plan knows the real size of the table.
    """
    folder = df.sparkSession.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; intermediate tables are written there")
    path = f"{folder}/{uuid.uuid4().hex}"
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE rank file (one base64 token and its rank per line)."""
    with open(path, "rb") as fh:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in fh if line.strip())}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
