"""Market activity kept current while the registers stream in: quick resales, and sales beside permits.

Both jobs keep running aggregates that no late line is too late for
(``cadastra.streaming.changes``), so the order of arrival doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions import iso_date, is_finite, to_integral
from cadastra.operators.cleaning import normalize_nulls, quoted
from cadastra.plans import market as M
from cadastra.plans import sqltext as q
from cadastra.plans import transactions as T
from cadastra.plans.building import standing_permits
from cadastra.sources.bronze import MUTATIONS, PERMITS, read_table_stream
from cadastra.streaming.changes import append_changes, current_rows
from cadastra.streaming.jobs import run_to_end, stream_folder

#: A resale is quick up to so many days after the sale before it.
QUICK = 365


def quick_resales(pairs: DataFrame) -> DataFrame:
    """The pairs of successive sales at most ``QUICK`` days apart, with the gain between their prices."""
    usable = (F.col("price_prev") != 0) & is_finite(F.col("price_prev")) & is_finite(F.col("price_next"))
    return pairs.where(F.col("days_between") <= QUICK).select(
        "id_parcelle", "id_mutation_prev", "id_mutation_next", "date_prev", "date_next", "days_between",
        F.when(usable, F.col("price_next") / F.col("price_prev") - 1).alias("gain"))


def stream_quick_resales(spark: SparkSession, bronze_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parcels resold within a year, with the gain, as transaction lines stream in.

    The stream keeps each sale of a parcel (earliest date, highest price),
    spread by parcel and transaction, so a parcel sold very often is no
    burden for one task.  The report pairs the sales committed so far: a late
    line that moves a sale, or puts another one in between, changes or
    withdraws a resale reported before.
    """
    folder = stream_folder(spark, bronze_dir, "parcel_sales")
    sales = M.repeat_sales(read_table_stream(spark, bronze_dir, MUTATIONS, max_files_per_trigger))
    run_to_end(sales.writeStream.outputMode("update").foreachBatch(append_changes(f"{folder}/changes")), f"{folder}/checkpoint")
    schema = "id_parcelle STRING, id_mutation STRING, date DATE, price DOUBLE"
    return quick_resales(M.paired_sales(current_rows(spark, f"{folder}/changes", ["id_parcelle", "id_mutation"], schema)))


def sale_events(lines: DataFrame) -> DataFrame:
    """A row per transaction line of a sale: code_commune, month, kind, record (its transaction), dwellings."""
    sold = normalize_nulls(lines.where(quoted("nature_mutation") == F.lit(T.SALE)).select("id_mutation", "code_commune", "date_mutation"),
                           ["code_commune", "date_mutation"])
    return sold.select("code_commune", F.trunc(iso_date(quoted("date_mutation")), "month").alias("month"), F.lit("sale").alias("kind"),
                       F.col("id_mutation").alias("record"), F.lit(None).cast("long").alias("dwellings"))


def permit_events(permits: DataFrame) -> DataFrame:
    """A row per permit record that was not cancelled, with the same columns; ``record`` is the whole record as text."""
    return standing_permits(permits).select(
        "code_commune", F.trunc(iso_date(quoted("date_autorisation")), "month").alias("month"), F.lit("permit").alias("kind"),
        F.to_json(F.struct(*[quoted(c) for c in permits.columns])).alias("record"), to_integral("nombre_logements_crees", "bigint").alias("dwellings"))


def stream_sales_and_permits_by_commune(spark: SparkSession, bronze_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales, building permits and authorised dwellings per commune and month, as both registers stream in.

    Both registers feed one query as events of the same form, so one
    checkpoint covers them and either can arrive first.
    """
    folder = stream_folder(spark, bronze_dir, "sales_and_permits")
    sales = sale_events(read_table_stream(spark, bronze_dir, MUTATIONS, max_files_per_trigger))
    permits = permit_events(read_table_stream(spark, bronze_dir, PERMITS, max_files_per_trigger))
    events = sales.unionByName(permits).where("code_commune IS NOT NULL AND month IS NOT NULL")
    counts = events.dropDuplicates(["code_commune", "month", "kind", "record"]).groupBy("code_commune", "month").agg(
        F.count_if(F.col("kind") == "sale").alias("n_sales"), F.count_if(F.col("kind") == "permit").alias("n_permis"),
        F.coalesce(F.sum("dwellings"), F.lit(0)).cast("long").alias("logements_autorises"))
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(append_changes(f"{folder}/changes")), f"{folder}/checkpoint")
    schema = "code_commune STRING, month DATE, n_sales BIGINT, n_permis BIGINT, logements_autorises BIGINT"
    return current_rows(spark, f"{folder}/changes", ["code_commune", "month"], schema)


# ---------------------------------------------------------------- the result in plain SQL

QUICK_RESALES_SQL = f"""SELECT id_parcelle, id_mutation_prev, id_mutation_next, date_prev, date_next, days_between,
       CASE WHEN price_prev <> 0 AND isfinite(price_prev) AND isfinite(price_next) THEN price_next / price_prev - 1 END AS gain
FROM ({M.REPEAT_SALES_PAIRS_SQL}) p WHERE days_between <= {QUICK}"""

SALES_AND_PERMITS_BY_COMMUNE_SQL = f"""WITH sales AS (
  SELECT {q.tok('code_commune')} AS code, CAST(date_trunc('month', {q.iso_date('date_mutation')}) AS DATE) AS m, count(DISTINCT id_mutation) AS n
  FROM mutations WHERE nature_mutation = 'Vente' GROUP BY ALL),
permits AS (
  SELECT code_commune AS code, CAST(date_trunc('month', {q.iso_date('date_autorisation')}) AS DATE) AS m, count(*) AS n,
         sum({q.integral(q.num('nombre_logements_crees'), 'BIGINT')}) AS crees
  FROM (SELECT DISTINCT identifiant_permis, {", ".join(f"{q.tok(c)} AS {c}" for c in (
      'type_permis', 'etat', 'date_autorisation', 'code_commune', 'nature_projet', 'type_logement', 'nombre_logements_crees',
      'nombre_logements_demolis', 'surface_habitation_creee'))} FROM permis_construire) p
  WHERE etat IS NULL OR lower(strip_accents(trim(etat))) <> 'annule' GROUP BY ALL)
SELECT coalesce(s.code, p.code) AS code_commune, coalesce(s.m, p.m) AS month, coalesce(s.n, 0) AS n_sales, coalesce(p.n, 0) AS n_permis,
       CAST(coalesce(p.crees, 0) AS BIGINT) AS logements_autorises
FROM (SELECT * FROM sales WHERE code IS NOT NULL AND m IS NOT NULL) s
FULL JOIN (SELECT * FROM permits WHERE code IS NOT NULL AND m IS NOT NULL) p ON s.code = p.code AND s.m = p.m"""
