"""Price per square metre statistics over the transactions silver rows.

Inputs are the silver rows of the transactions job (or its national
variant).  Counts and means are plain hash aggregates.  Medians, deciles,
top-ten cuts and percent ranks are exact and go through
``cadastra.operators.ranking``, which never sorts a whole group in one task.
Only finite prices enter a price statistic; rows with an infinite or
missing price still count as sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.functions import is_finite
from cadastra.operators.cleaning import quoted
from cadastra.operators.ranking import (
    lower_median_position,
    percent_position,
    rank_values,
    select_positions,
)
from cadastra.plans import sqltext as q
from cadastra.plans.transactions import (
    CLEAN_TRANSACTIONS_DETAIL_SQL,
    CLEAN_TRANSACTIONS_SQL,
    NATIONAL_TRANSACTIONS_SQL,
    clean_transaction_detail_rows,
    clean_transaction_rows,
    national_transaction_rows,
)
from cadastra.sources.bronze import MUTATIONS, read_table

PRICE = "prix_m2"


def _finite() -> F.Column:
    return is_finite(F.col(PRICE))


DECILES = [10, 20, 30, 40, 50, 60, 70, 80, 90]
PREMISES_TYPES = {
    "n_appartement": "Appartement",
    "n_maison": "Maison",
    "n_dependance": "Dépendance",
    "n_local": "Local industriel. commercial ou assimilé",
}


def _silver(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return clean_transaction_rows(read_table(spark, bronze_dir, MUTATIONS))


def priced_values(rows: DataFrame, groups: list[str]) -> DataFrame:
    """The group columns and the price, null where it is not finite (a sale without a usable price)."""
    return rows.select(*[quoted(g) for g in groups], F.when(_finite(), F.col(PRICE)).alias(PRICE))


def sales_and_median(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Per group present in ``rows``: n_sales, n_priced and the exact lower median of finite prices.

    Sales and priced sales are counted from the same collapsed values as the
    median, so the rows are computed once.
    """
    med = select_positions(priced_values(rows, groups), groups, PRICE, {"median_prix_m2": lower_median_position})
    return med.select(*[quoted(g) for g in groups], F.col("n_all").alias("n_sales"),
                      F.col("n").alias("n_priced"), "median_prix_m2")


def price_stats(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Sales, priced sales, mean, min and max of finite prices per group."""
    fp = F.when(_finite(), F.col(PRICE))
    return rows.groupBy(*[quoted(g) for g in groups]).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count_if(_finite()).alias("n_priced"),
        F.avg(fp).alias("mean_prix_m2"),
        F.min(fp).alias("min_prix_m2"),
        F.max(fp).alias("max_prix_m2"),
    )


def medians_by_district_year(rows: DataFrame) -> DataFrame:
    """n_priced and lower median per (district, year) present, null year its own group."""
    return sales_and_median(rows, ["Arrondissement", "annee_mutation"]).select(
        "Arrondissement", "annee_mutation", "n_priced", "median_prix_m2")


def ranked_medians(rows: DataFrame) -> DataFrame:
    """District-year medians without null years or null medians."""
    return medians_by_district_year(rows).where(
        F.col("annee_mutation").isNotNull() & F.col("median_prix_m2").isNotNull())


# ---------------------------------------------------------------- queries

def price_m2_by_district_year(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Sales and mean, lowest and highest price per m² per district and year."""
    return price_stats(_silver(spark, bronze_dir), ["Arrondissement", "annee_mutation"])


def median_price_m2_by_district_year(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Exact lower median price per m² per district and year."""
    return medians_by_district_year(_silver(spark, bronze_dir))


def price_m2_deciles_by_district(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Deciles of the price per m² per district over all years."""
    rows = _silver(spark, bronze_dir)
    dec = select_positions(priced_values(rows, ["Arrondissement"]), ["Arrondissement"], PRICE,
                           {f"p{k}": percent_position(k) for k in DECILES})
    return dec.select("Arrondissement", F.col("n").alias("n_priced"), *[f"p{k}" for k in DECILES])


def price_m2_by_district_type_rooms(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Sales and median price per m² by district, premises type and rooms."""
    return sales_and_median(_silver(spark, bronze_dir),
                            ["Arrondissement", "type_local", "nombre_pieces_principales"])


def price_m2_yoy_by_district(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Year-over-year change of each district's median price per m²."""
    med = ranked_medians(_silver(spark, bronze_dir)).select("Arrondissement", "annee_mutation", "median_prix_m2")
    prev = med.select("Arrondissement", (F.col("annee_mutation") + 1).alias("annee_mutation"),
                      F.col("median_prix_m2").alias("prev_median_prix_m2"))
    out = med.join(prev, ["Arrondissement", "annee_mutation"], "left")
    change = F.when(F.col("prev_median_prix_m2") != 0,
                    F.col("median_prix_m2") / F.col("prev_median_prix_m2") - 1)
    return out.select("Arrondissement", "annee_mutation", "median_prix_m2", "prev_median_prix_m2",
                      change.alias("change"))


def district_price_rank_by_year(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Districts ranked by median price per m² each year (equal medians share a rank)."""
    med = ranked_medians(_silver(spark, bronze_dir))
    by_year = Window.partitionBy("annee_mutation")
    return med.select(
        "annee_mutation", "Arrondissement", "median_prix_m2",
        F.rank().over(by_year.orderBy(F.desc("median_prix_m2"))).cast("int").alias("price_rank"),
        F.count(F.lit(1)).over(by_year).cast("int").alias("n_districts"),
    )


def price_trend_by_district(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Least-squares yearly slope of each district's median price per m²."""
    med = ranked_medians(_silver(spark, bronze_dir))
    y, x = F.col("median_prix_m2"), F.col("annee_mutation").cast("double")
    fit = med.groupBy("Arrondissement").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.regr_slope(y, x).alias("slope_per_year"),
        F.regr_intercept(y, x).alias("intercept"),
        F.avg(y).alias("mean_median"),
    ).where(F.col("n_years") >= 2)
    return fit.withColumn("relative_trend", F.when(F.col("mean_median") != 0,
                                                   F.col("slope_per_year") / F.col("mean_median")))


def top_price_m2_sales_per_district(spark: SparkSession, bronze_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most expensive sales per m² of each district, ties at the cut included."""
    rows = _silver(spark, bronze_dir).where(_finite())
    cut = select_positions(rows.select("Arrondissement", PRICE), ["Arrondissement"], PRICE,
                           {"__cut": lambda n: F.greatest(n - F.lit(top - 1), F.lit(1))})
    cand = rows.join(cut.select("Arrondissement", "__cut"), "Arrondissement").where(F.col(PRICE) >= F.col("__cut"))
    values = cand.groupBy("Arrondissement", PRICE).agg(F.count(F.lit(1)).alias("__cnt"))
    desc = Window.partitionBy("Arrondissement").orderBy(F.desc(PRICE))
    ranks = values.withColumn("price_rank", (F.sum("__cnt").over(desc) - F.col("__cnt") + 1).cast("int"))
    out = cand.join(ranks.select("Arrondissement", PRICE, "price_rank"), ["Arrondissement", PRICE])
    return out.where(F.col("price_rank") <= top).select(
        "Arrondissement", "price_rank", PRICE, "annee_mutation", "type_local", "nombre_pieces_principales")


def sale_price_percentile_in_district(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Each sale with the share of cheaper sales of its district and year."""
    keys = ["Arrondissement", "annee_mutation"]
    rows = _silver(spark, bronze_dir).where(_finite() & F.col("annee_mutation").isNotNull())
    ranks = rank_values(rows.select(*keys, PRICE), keys, PRICE)
    pr = F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(F.col("n_below") / (F.col("n") - 1))
    out = rows.join(ranks.select(*keys, PRICE, pr.alias("percent_rank")), keys + [PRICE])
    return out.select("Arrondissement", "annee_mutation", PRICE, "type_local", "nombre_pieces_principales",
                      "percent_rank")


def price_m2_histogram(spark: SparkSession, bronze_dir: str, band: int = 1000) -> DataFrame:
    """Sales per district and price band of ``band`` euros per m²."""
    rows = _silver(spark, bronze_dir).where(_finite())
    start = (F.floor(F.col(PRICE) / F.lit(band)) * F.lit(band)).cast("long")
    return rows.groupBy("Arrondissement", start.alias("band_start")).agg(F.count(F.lit(1)).alias("n_sales"))


def price_m2_rollup_district_year(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Sales and mean price per district and year, with district subtotals and a Paris total."""
    rows = _silver(spark, bronze_dir)
    fp = F.when(_finite(), F.col(PRICE))
    by_year = rows.groupBy("Arrondissement", "annee_mutation").agg(
        F.count(F.lit(1)).alias("n_sales"), F.count_if(_finite()).alias("n_priced"), F.sum(fp).alias("__sum"))

    def level(number: int, *keys: str) -> DataFrame:
        totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_sales", "n_priced")] + [F.sum("__sum").alias("__sum")]
        # without keys this is a total, which has its row even when there are no sales
        summed = by_year.groupBy(*keys).agg(*totals) if keys else by_year.agg(*totals)
        shown = [F.col(c) if c in keys else F.lit(None).cast("int").alias(c) for c in ("Arrondissement", "annee_mutation")]
        mean = F.when(F.col("n_priced") > 0, F.col("__sum") / F.col("n_priced"))
        return summed.select(F.lit(number).alias("level"), *shown, "n_sales", "n_priced", mean.alias("mean_prix_m2"))

    return level(0, "Arrondissement", "annee_mutation").unionByName(level(1, "Arrondissement")).unionByName(level(2))


def type_local_mix_by_district(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Sales per district for each premises type, one column per type."""
    rows = _silver(spark, bronze_dir)
    t = F.col("type_local")
    known = F.coalesce(t.isin(*PREMISES_TYPES.values()), F.lit(False))
    return rows.groupBy("Arrondissement").agg(
        *[F.count_if(F.coalesce(t == v, F.lit(False))).alias(name) for name, v in PREMISES_TYPES.items()],
        F.count_if(~known).alias("n_other"),
    )


def sales_count_by_district_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Monthly single-lot Paris sales per district with total declared value."""
    rows = clean_transaction_detail_rows(read_table(spark, bronze_dir, MUTATIONS))
    return rows.groupBy("Arrondissement", F.trunc("date_mutation", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count_if(_finite()).alias("n_priced"),
        F.sum("valeur_fonciere").alias("total_valeur_fonciere"),
    )


def rolling_12m_median_price_m2_by_district(spark: SparkSession, bronze_dir: str, months: int = 12) -> DataFrame:
    """Trailing ``months``-month lower median price per m² per district and month.

    Each sale is copied into the (at most ``months``) windows that contain
    its month, so each window is an ordinary group for the exact median.
    """
    rows = clean_transaction_detail_rows(read_table(spark, bronze_dir, MUTATIONS)).where(
        F.col("date_mutation").isNotNull() & _finite())
    dated = rows.select("Arrondissement", F.trunc("date_mutation", "month").alias("__m"), PRICE)
    present = dated.select("Arrondissement", F.col("__m").alias("month")).distinct()
    spread = dated.select("Arrondissement", PRICE,
                          F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("__i"), "__m") \
        .select("Arrondissement", PRICE, F.add_months("__m", F.col("__i")).alias("month"))
    spread = spread.join(present, ["Arrondissement", "month"], "left_semi")
    med = select_positions(spread, ["Arrondissement", "month"], PRICE, {"median_prix_m2": lower_median_position})
    return med.select("Arrondissement", "month", F.col("n").alias("n_priced"), "median_prix_m2")


def price_m2_by_department_year(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Sales and median price per m² per department and year, all departments."""
    rows = national_transaction_rows(read_table(spark, bronze_dir, MUTATIONS))
    return sales_and_median(rows, ["code_departement", "annee_mutation"])


def price_m2_by_district_quarter(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Sales and exact lower median price per m² per district and calendar quarter.

    The quarter is the first day of the quarter of the sale date; sales
    without a valid date form the group with a null quarter.
    """
    rows = clean_transaction_detail_rows(read_table(spark, bronze_dir, MUTATIONS)).withColumn(
        "quarter", F.trunc("date_mutation", "quarter"))
    return sales_and_median(rows, ["Arrondissement", "quarter"])


def sales_by_premises_type_and_department(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Single-lot sales and exact lower median price per m² per department and premises type, all years."""
    rows = national_transaction_rows(read_table(spark, bronze_dir, MUTATIONS))
    return sales_and_median(rows, ["code_departement", "type_local"])


# ---------------------------------------------------------------- the result in plain SQL

def _median_sql(rows_sql: str, groups: list[str], with_sales: bool = True) -> str:
    g = ", ".join(groups)
    med = q.quantile_from(rows_sql, groups, "prix_m2", {"m": (1, 2)})
    sales = "count(*) AS n_sales, " if with_sales else ""
    return f"""SELECT {", ".join("c." + x for x in groups)}, {("c.n_sales, " if with_sales else "")}c.n_priced, m.m AS median_prix_m2
FROM (SELECT {g}, {sales}count(*) FILTER (WHERE {q.finite('prix_m2')}) AS n_priced
      FROM ({rows_sql}) r GROUP BY {g}) c
LEFT JOIN {med} m ON {" AND ".join(f"c.{x} IS NOT DISTINCT FROM m.{x}" for x in groups)}"""


PRICE_M2_BY_DISTRICT_YEAR_SQL = f"""SELECT Arrondissement, annee_mutation, count(*) AS n_sales,
       count(*) FILTER (WHERE {q.finite('prix_m2')}) AS n_priced,
       avg(prix_m2) FILTER (WHERE {q.finite('prix_m2')}) AS mean_prix_m2,
       min(prix_m2) FILTER (WHERE {q.finite('prix_m2')}) AS min_prix_m2,
       max(prix_m2) FILTER (WHERE {q.finite('prix_m2')}) AS max_prix_m2
FROM ({CLEAN_TRANSACTIONS_SQL}) c GROUP BY 1, 2"""

MEDIAN_PRICE_M2_BY_DISTRICT_YEAR_SQL = _median_sql(CLEAN_TRANSACTIONS_SQL, ["Arrondissement", "annee_mutation"],
                                                   with_sales=False)

PRICE_M2_BY_DISTRICT_TYPE_ROOMS_SQL = _median_sql(
    CLEAN_TRANSACTIONS_SQL, ["Arrondissement", "type_local", "nombre_pieces_principales"])

PRICE_M2_BY_DEPARTMENT_YEAR_SQL = _median_sql(NATIONAL_TRANSACTIONS_SQL, ["code_departement", "annee_mutation"])

_DECILE_POS = {f"p{k}": (k, 100) for k in DECILES}
PRICE_M2_DECILES_BY_DISTRICT_SQL = f"""SELECT g.Arrondissement, coalesce(d.n, 0) AS n_priced,
       {", ".join(f"d.p{k}" for k in DECILES)}
FROM (SELECT DISTINCT Arrondissement FROM ({CLEAN_TRANSACTIONS_SQL}) c) g
LEFT JOIN {q.quantile_from(CLEAN_TRANSACTIONS_SQL, ["Arrondissement"], "prix_m2", _DECILE_POS)} d
  ON g.Arrondissement = d.Arrondissement"""

_RANKED_MEDIANS_SQL = f"""SELECT * FROM ({MEDIAN_PRICE_M2_BY_DISTRICT_YEAR_SQL}) m
WHERE annee_mutation IS NOT NULL AND median_prix_m2 IS NOT NULL"""

PRICE_M2_YOY_BY_DISTRICT_SQL = f"""SELECT a.Arrondissement, a.annee_mutation, a.median_prix_m2,
       b.median_prix_m2 AS prev_median_prix_m2,
       CASE WHEN b.median_prix_m2 <> 0 THEN a.median_prix_m2 / b.median_prix_m2 - 1 END AS change
FROM ({_RANKED_MEDIANS_SQL}) a
LEFT JOIN ({_RANKED_MEDIANS_SQL}) b ON a.Arrondissement = b.Arrondissement AND b.annee_mutation = a.annee_mutation - 1"""

DISTRICT_PRICE_RANK_BY_YEAR_SQL = f"""SELECT annee_mutation, Arrondissement, median_prix_m2,
       CAST(rank() OVER (PARTITION BY annee_mutation ORDER BY median_prix_m2 DESC) AS INTEGER) AS price_rank,
       CAST(count(*) OVER (PARTITION BY annee_mutation) AS INTEGER) AS n_districts
FROM ({_RANKED_MEDIANS_SQL}) m"""

PRICE_TREND_BY_DISTRICT_SQL = f"""SELECT *, CASE WHEN mean_median <> 0 THEN slope_per_year / mean_median END AS relative_trend
FROM (SELECT Arrondissement, CAST(count(*) AS INTEGER) AS n_years,
             regr_slope(median_prix_m2, annee_mutation) AS slope_per_year,
             regr_intercept(median_prix_m2, annee_mutation) AS intercept,
             avg(median_prix_m2) AS mean_median
      FROM ({_RANKED_MEDIANS_SQL}) m GROUP BY 1 HAVING count(*) >= 2) t"""

TOP_PRICE_M2_SALES_PER_DISTRICT_SQL = f"""SELECT * FROM (
  SELECT Arrondissement, CAST(rank() OVER (PARTITION BY Arrondissement ORDER BY prix_m2 DESC) AS INTEGER) AS price_rank,
         prix_m2, annee_mutation, type_local, nombre_pieces_principales
  FROM ({CLEAN_TRANSACTIONS_SQL}) c WHERE {q.finite('prix_m2')}) r
WHERE price_rank <= 10"""

SALE_PRICE_PERCENTILE_IN_DISTRICT_SQL = f"""SELECT Arrondissement, annee_mutation, prix_m2, type_local, nombre_pieces_principales,
       CASE WHEN count(*) OVER w <= 1 THEN 0.0
            ELSE (rank() OVER (w ORDER BY prix_m2) - 1) / (count(*) OVER w - 1) END AS percent_rank
FROM ({CLEAN_TRANSACTIONS_SQL}) c
WHERE {q.finite('prix_m2')} AND annee_mutation IS NOT NULL
WINDOW w AS (PARTITION BY Arrondissement, annee_mutation)"""

PRICE_M2_HISTOGRAM_SQL = f"""SELECT Arrondissement, CAST(floor(prix_m2 / 1000) * 1000 AS BIGINT) AS band_start,
       count(*) AS n_sales
FROM ({CLEAN_TRANSACTIONS_SQL}) c WHERE {q.finite('prix_m2')} GROUP BY 1, 2"""

PRICE_M2_ROLLUP_DISTRICT_YEAR_SQL = f"""SELECT CAST(CASE grouping(Arrondissement, annee_mutation) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       Arrondissement, annee_mutation, count(*) AS n_sales,
       count(*) FILTER (WHERE {q.finite('prix_m2')}) AS n_priced,
       avg(prix_m2) FILTER (WHERE {q.finite('prix_m2')}) AS mean_prix_m2
FROM ({CLEAN_TRANSACTIONS_SQL}) c GROUP BY ROLLUP (Arrondissement, annee_mutation)"""

TYPE_LOCAL_MIX_BY_DISTRICT_SQL = f"""SELECT Arrondissement,
       {", ".join(f"count(*) FILTER (WHERE type_local = '{v}') AS {k}" for k, v in PREMISES_TYPES.items())},
       count(*) FILTER (WHERE type_local IS NULL OR type_local NOT IN ({", ".join(f"'{v}'" for v in PREMISES_TYPES.values())})) AS n_other
FROM ({CLEAN_TRANSACTIONS_SQL}) c GROUP BY 1"""

SALES_COUNT_BY_DISTRICT_MONTH_SQL = f"""SELECT Arrondissement, CAST(date_trunc('month', date_mutation) AS DATE) AS month,
       count(*) AS n_sales, count(*) FILTER (WHERE {q.finite('prix_m2')}) AS n_priced,
       sum(valeur_fonciere) AS total_valeur_fonciere
FROM ({CLEAN_TRANSACTIONS_DETAIL_SQL}) c GROUP BY 1, 2"""

_MONTHLY_SQL = f"""SELECT Arrondissement, CAST(date_trunc('month', date_mutation) AS DATE) AS m, prix_m2
FROM ({CLEAN_TRANSACTIONS_DETAIL_SQL}) c WHERE date_mutation IS NOT NULL AND {q.finite('prix_m2')}"""

ROLLING_12M_MEDIAN_PRICE_M2_BY_DISTRICT_SQL = f"""SELECT Arrondissement, month, n AS n_priced, med AS median_prix_m2
FROM {q.quantile_from(f'''SELECT t.Arrondissement, t.month, s.prix_m2
      FROM (SELECT DISTINCT Arrondissement, m AS month FROM ({_MONTHLY_SQL}) a) t
      JOIN ({_MONTHLY_SQL}) s ON s.Arrondissement = t.Arrondissement
       AND s.m > CAST(t.month - INTERVAL 12 MONTH AS DATE) AND s.m <= t.month''',
      ["Arrondissement", "month"], "prix_m2", {"med": (1, 2)})} r"""

PRICE_M2_BY_DISTRICT_QUARTER_SQL = _median_sql(
    f"""SELECT *, CAST(date_trunc('quarter', date_mutation) AS DATE) AS quarter
        FROM ({CLEAN_TRANSACTIONS_DETAIL_SQL}) d""", ["Arrondissement", "quarter"])

SALES_BY_PREMISES_TYPE_AND_DEPARTMENT_SQL = _median_sql(NATIONAL_TRANSACTIONS_SQL, ["code_departement", "type_local"])
