"""From raw documents to token ids: quality rules, de-duplication, source mixture, encoding.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before has kept, and the folder of the tables, and returns a
table; all but the last return the columns of ``documents``.  ``run`` applies
them one after another and keeps every stage's table as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.bpe import encode_and_restore
from cadastra.llm.documents import read_documents, tokenizer_file, write_parquet
from cadastra.llm.mixing import repeat_by_mixture
from cadastra.llm.near_duplicates import drop_near_duplicates
from cadastra.llm.quality import keep_good_documents
from cadastra.llm.suffix_dedup import drop_repeated_bytes
from cadastra.settings import lake_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and resemble the others of their language and source."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the strings of 50 bytes that an earlier document has."""
    return drop_repeated_bytes(docs).withColumn("n_chars", F.length("text").cast("long"))


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return repeat_by_mixture(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return encode_and_restore(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_strings", repeated_strings),
    ("source_mixture", source_mixture),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the tables go to a new folder under the lake root."""
    folder = lake_path(spark, "corpus", uuid.uuid4().hex)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        write_parquet(stage(spark, docs, sf_dir), f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
