"""Building permits set against social housing and the census, and rents against sale prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.functions import district_suffix_or_null, is_finite, iso_date, to_integral, to_number
from cadastra.operators.cleaning import normalize_nulls, null_safe_join, quoted
from cadastra.operators.ranking import lower_median_position, select_positions
from cadastra.plans import housing as H
from cadastra.plans import prices as P
from cadastra.plans import sqltext as q
from cadastra.plans import transactions as T
from cadastra.plans.market import PARIS_DISTRICT_CODE, typed_census
from cadastra.sources.bronze import CENSUS, MUTATIONS, PERMITS, RENTS, read_table

#: The state 'Annulé' (cancelled) in any case; the accent may be a character of its own.
CANCELLED_PATTERN = "^\\s*annul(\u00e9|e\u0301)\\s*$"


def is_cancelled(state: Column) -> Column:
    """True for a cancelled permit; a missing state is not cancelled."""
    return F.coalesce(F.lower(state).rlike(CANCELLED_PATTERN), F.lit(False))


def standing_permits(permits: DataFrame) -> DataFrame:
    """Permit records that were not cancelled, repeats included, missing-value tokens made null."""
    return normalize_nulls(permits).where(~is_cancelled(quoted("etat")))


def valid_permits(permits: DataFrame) -> DataFrame:
    """Distinct permit records that were not cancelled, missing-value tokens made null."""
    return standing_permits(permits).distinct()


def new_build_vs_social_housing_by_district(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Authorised dwellings next to financed social dwellings, per Paris district and year."""
    paris = read_table(spark, bronze_dir, PERMITS).where(quoted("code_commune").rlike(PARIS_DISTRICT_CODE))
    permits = valid_permits(paris).groupBy(
        district_suffix_or_null(quoted("code_commune")).alias("Arrondissement"), F.year(iso_date(quoted("date_autorisation"))).alias("annee")).agg(
        F.count(F.lit(1)).alias("n_permis"), F.sum(to_integral("nombre_logements_crees", "bigint")).alias("logements_autorises"))
    financed = H.social_housing_by_district_year(spark, bronze_dir).select(
        "Arrondissement", F.col("annee_financement").alias("annee"), F.col("total_logements").alias("logements_finances"))
    both = null_safe_join(permits, financed, ["Arrondissement", "annee"], "full")
    ratio = F.when(F.col("logements_autorises") != 0, F.col("logements_finances") / F.col("logements_autorises"))
    return both.select("Arrondissement", "annee", F.coalesce("n_permis", F.lit(0)).cast("long").alias("n_permis"), "logements_autorises",
                       "logements_finances", ratio.alias("financed_per_authorised"))


def construction_rate_by_commune(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Dwellings authorised and demolished per commune, and the net gain per thousand census dwellings."""
    permits = valid_permits(read_table(spark, bronze_dir, PERMITS)).groupBy("code_commune").agg(
        F.count(F.lit(1)).alias("n"), F.sum(to_integral("nombre_logements_crees", "bigint")).alias("built"),
        F.sum(to_integral("nombre_logements_demolis", "bigint")).alias("razed"))
    census = typed_census(read_table(spark, bronze_dir, CENSUS)).select("CODGEO", "LIBGEO", "P21_LOG")
    counts = census.join(permits, F.col("CODGEO") == F.col("code_commune"), "left").fillna(0, ["n", "built", "razed"])
    rate = F.when(F.col("P21_LOG") != 0, F.lit(1000.0) * (F.col("built") - F.col("razed")) / F.col("P21_LOG"))
    return counts.select("CODGEO", "LIBGEO", F.col("n").alias("n_permis"), F.col("built").alias("logements_crees"),
                         F.col("razed").alias("logements_demolis"), rate.alias("net_per_1000"))


def gross_rental_yield_by_district(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Twelve monthly reference rents over the median sale price, per square metre, Paris district and year."""
    rents = normalize_nulls(read_table(spark, bronze_dir, RENTS)).distinct().select(
        to_integral("arrondissement").alias("Arrondissement"), to_integral("annee").alias("annee"), to_number("loyer_reference").alias("loyer"))
    usable = rents.where(F.col("Arrondissement").between(1, 20) & F.col("annee").isNotNull() & is_finite(F.col("loyer")))
    medians = select_positions(usable, ["Arrondissement", "annee"], "loyer", {"loyer_m2": lower_median_position})
    sales = P.medians_by_district_year(T.clean_transaction_rows(read_table(spark, bronze_dir, MUTATIONS))).select(
        "Arrondissement", F.col("annee_mutation").alias("annee"), "median_prix_m2")
    both = medians.join(sales, ["Arrondissement", "annee"], "left")
    gross = F.when(F.col("median_prix_m2") != 0, 12 * F.col("loyer_m2") / F.col("median_prix_m2"))
    return both.select("Arrondissement", "annee", F.col("n").alias("n_loyers"), "loyer_m2", "median_prix_m2", gross.alias("gross_yield"))


def implausible_sale_prices(spark: SparkSession, bronze_dir: str, factor: float = 5.0) -> DataFrame:
    """Single-lot sales priced more than ``factor`` times above or below the median of their department and year."""
    rows = T.national_transaction_rows(read_table(spark, bronze_dir, MUTATIONS))
    keys = ["code_departement", "annee_mutation"]
    usual = P.sales_and_median(rows, keys).select(*keys, F.col("median_prix_m2").alias("usual_prix_m2"))
    price, typical = F.col("prix_m2"), F.col("usual_prix_m2")
    far = (F.abs(price) == float("inf")) | (price > factor * typical) | (price * factor < typical)
    return null_safe_join(rows, usual, keys, "left").where(F.coalesce(far, F.lit(False))).select(*T.NATIONAL_COLUMNS, "usual_prix_m2")


# ---------------------------------------------------------------- permits before a sale

MONTHS_BEFORE = 24


def authorised_before(permits: DataFrame, moments: DataFrame) -> DataFrame:
    """Permits and dwellings authorised before each (code_commune, day) of ``moments``, since the beginning: n, dwellings.

    The permits are summed by day first, and the running sums go over days,
    so a commune costs as much as it has days, however many permits it issued.
    """
    daily = permits.groupBy("code_commune", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("dwellings").alias("dwellings"))
    asked = moments.select("code_commune", "day").distinct()
    both = daily.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    earlier = Window.partitionBy("code_commune").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    sums = both.select("code_commune", "day", "asked", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "dwellings")])
    return sums.where("asked").drop("asked")


def dwellings_authorised_before_sale(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every single-lot sale with the permits and dwellings authorised in its commune in the 24 months before."""
    sales = T.clean_transaction_detail_rows(read_table(spark, bronze_dir, MUTATIONS), department=None, with_district=False).select(
        "code_departement", "code_commune", "date_mutation", "prix_m2", "type_local")
    permits = valid_permits(read_table(spark, bronze_dir, PERMITS)).select(
        "code_commune", iso_date(quoted("date_autorisation")).alias("day"), to_integral("nombre_logements_crees", "bigint").alias("dwellings"))
    days = sales.where("code_commune IS NOT NULL AND date_mutation IS NOT NULL").select("code_commune", "date_mutation").distinct()
    ends = days.select("code_commune", "date_mutation", F.explode(F.array("date_mutation", F.add_months("date_mutation", -MONTHS_BEFORE))).alias("day"))
    sums = authorised_before(permits.where("code_commune IS NOT NULL AND day IS NOT NULL"), ends)
    reached = null_safe_join(ends, sums, ["code_commune", "day"], "left")
    # sums only grow, so the later end of the period has the larger ones, whatever the order of the two rows
    gained = reached.groupBy("code_commune", "date_mutation").agg(*[
        (F.max_by(c, "day") - F.min_by(c, "day")).cast("long").alias(name) for c, name in (("n", "n_permis"), ("dwellings", "logements_autorises"))])
    return null_safe_join(sales, gained, ["code_commune", "date_mutation"], "left")


_PERMIT_COLUMNS = ["type_permis", "etat", "date_autorisation", "code_commune", "nature_projet", "type_logement",
                   "nombre_logements_crees", "nombre_logements_demolis", "surface_habitation_creee"]

DWELLINGS_AUTHORISED_BEFORE_SALE_SQL = f"""WITH permits AS (
  SELECT code_commune AS code, {q.iso_date('date_autorisation')} AS day, {q.integral(q.num('nombre_logements_crees'), 'BIGINT')} AS crees
  FROM (SELECT DISTINCT identifiant_permis, {", ".join(f"{q.tok(c)} AS {c}" for c in _PERMIT_COLUMNS)} FROM permis_construire) p
  WHERE etat IS NULL OR lower(strip_accents(trim(etat))) <> 'annule'),
sales AS (
  SELECT code_departement, code_commune, {q.iso_date('date_mutation')} AS date_mutation,
         {q.unit_price('n_valeur_fonciere', 'n_surface_reelle_bati')} AS prix_m2, type_local
  FROM ({T.DISTINCT_TRANSACTIONS_SQL}) d
  WHERE nature_mutation = 'Vente' AND n_nombre_lots = 1 AND n_valeur_fonciere IS NOT NULL AND n_surface_reelle_bati IS NOT NULL),
counted AS (
  SELECT code_commune, date_mutation, count(code) AS n, coalesce(sum(crees), 0) AS crees
  FROM (SELECT DISTINCT code_commune, date_mutation FROM sales WHERE code_commune IS NOT NULL AND date_mutation IS NOT NULL) s
  LEFT JOIN permits ON code = code_commune AND day < date_mutation AND day >= date_mutation - INTERVAL {MONTHS_BEFORE} MONTH
  GROUP BY ALL)
SELECT s.*, n AS n_permis, CAST(crees AS BIGINT) AS logements_autorises FROM sales s LEFT JOIN counted c USING (code_commune, date_mutation)"""
