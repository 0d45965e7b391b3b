"""The stages one after another on the smallest generated documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_odd_tables(spark, small):
    """Columns named like those that the stages use, nulls, repeated rows, and no rows at all."""
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(60)
    for name in ("mark", "rejected", "copy", "of_copy", "node", "group", "kept", "source_size", "n", "data"):
        docs = docs.withColumn(name, F.lit("x"))
    odd = docs.limit(1).select([F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    docs = docs.union(docs.limit(9)).union(odd).union(odd).union(docs.limit(1).withColumn("text", F.lit("")).withColumn("doc_id", F.lit(-1).cast("long")))
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small)
        assert name == "token_ids" or result.columns == docs.columns
        assert result.count() > 0 and stage(spark, docs.limit(0), small).count() == 0


def test_stages_keep_the_columns_and_encode_what_is_left(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, small).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0 and counts[4] == counts[5] > 0
    assert docs.where("n_tokens != size(ids)").count() == 0
