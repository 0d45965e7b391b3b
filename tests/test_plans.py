"""Physical plans: pruned and filtered scans, one shuffle, no Python in the cleaning jobs."""

from __future__ import annotations

import contextlib
import io
import re

from cadastra.plans import housing, transactions


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_transactions_plan(spark, small):
    text = plan_text(transactions.clean_transactions_rows_query(spark, small))
    assert text.count("Exchange (") == 1
    assert "EqualTo(code_departement,75)" in text and "EqualTo(nature_mutation,Vente)" in text
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert marker not in text
    schema = text.split("ReadSchema: struct<")[1].split(">\n")[0]
    assert len(schema.split(",")) == 9 and "id_mutation" not in schema


def test_housing_plan(spark, small):
    text = plan_text(housing.clean_social_housing_rows_query(spark, small))
    assert text.count("Exchange (") == 1
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_hot_row_and_hot_district(spark, small):
    """One invented row repeated 30,000 times and a district holding most rows still give exact results."""
    from pyspark.sql import functions as F
    from cadastra.plans import audit, prices
    from tests.support import assert_same_bag
    base = spark.read.parquet(f"{small}/mutations.parquet")
    hot = base.limit(1).withColumns({
        "code_departement": F.lit("75"), "nature_mutation": F.lit("Vente"), "nombre_lots": F.lit("1"),
        "code_commune": F.lit("75115"), "valeur_fonciere": F.lit("600000"), "surface_reelle_bati": F.lit("60"),
        "date_mutation": F.lit("2022-05-05")})
    many = hot.crossJoin(spark.range(30000).select()).repartition(8)
    district = hot.crossJoin(spark.range(5000).select((F.col("id") + 1).cast("string").alias("__v"))) \
        .withColumn("valeur_fonciere", F.col("__v")).drop("__v")
    bronze = base.unionByName(many).unionByName(district)
    rows = transactions.clean_transaction_rows(bronze)
    tree = plan_text(rows).split("\n\n")[0]
    assert re.search(r"Exchange \(\d+\)\n\s*\+- HashAggregate", tree), "no map-side aggregate below the shuffle"
    assert rows.where("Arrondissement = 15 AND prix_m2 = 10000.0").count() == 1 + \
        transactions.clean_transaction_rows(base).where("Arrondissement = 15 AND prix_m2 = 10000.0").count()
    counts = audit.transaction_counts(bronze).first()
    assert counts.loaded == base.count() + 35000
    med = {r.annee_mutation: r.median_prix_m2 for r in
           prices.medians_by_district_year(rows).where("Arrondissement = 15").collect()}
    values = sorted(r.prix_m2 for r in rows.where("Arrondissement = 15 AND annee_mutation = 2022").collect()
                    if r.prix_m2 is not None)
    assert med[2022] == values[(len(values) + 1) // 2 - 1]
    assert_same_bag(prices.medians_by_district_year(rows).where("Arrondissement = 15 AND annee_mutation = 2022")
                    .select("n_priced"), [(len(values),)])
