"""Market views that join transactions, social housing and the census, plus approximate reports.

The census has one row per French commune, a size fixed by geography (about
35,000 rows) and not by the volume of transactions, so joining it is cheap
whatever the size of the register; the join is left to adaptive execution,
which broadcasts it from its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions import (
    district_suffix_or_null,
    is_finite,
    iso_date,
    release_of,
    to_number,
)
from cadastra.operators.cleaning import (
    copy_key_names,
    normalize_nulls,
    numeric_key_columns,
    quoted,
    with_copy_keys,
)
from cadastra.operators.sequence import previous_in_order
from cadastra.plans import housing as H
from cadastra.plans import sqltext as q
from cadastra.plans import transactions as T
from cadastra.plans.prices import PRICE, sales_and_median
from cadastra.sources.bronze import CENSUS, HOUSING, MUTATIONS, read_table

CENSUS_COUNTS = [
    "P21_LOG", "P21_RP", "P21_RSECOCC", "P21_LOGVAC", "P21_MAISON", "P21_APPART",
    "P21_RP_1P", "P21_RP_2P", "P21_RP_3P", "P21_RP_4P", "P21_RP_5PP",
    "P21_RP_PROP", "P21_RP_LOC", "P21_RP_LOCHLMV", "P21_RP_GRAT",
]
PARIS_DISTRICT_CODE = r"^751(0[1-9]|1[0-9]|20)$"


def _finite() -> F.Column:
    return is_finite(F.col(PRICE))


def typed_census(census: DataFrame) -> DataFrame:
    """Census rows with text codes and double counts, nothing added, dropped or merged."""
    return census.select(quoted("CODGEO").cast("string").alias("CODGEO"),
                         quoted("LIBGEO").cast("string").alias("LIBGEO"),
                         *[quoted(c).cast("double").alias(c) for c in CENSUS_COUNTS])


def census_districts(census: DataFrame) -> DataFrame:
    """Dwelling stock of each Paris district present in the census."""
    rows = census.where(quoted("CODGEO").rlike(PARIS_DISTRICT_CODE))
    return rows.select(
        F.right(quoted("CODGEO"), F.lit(2)).cast("int").alias("Arrondissement"),
        quoted("P21_LOG").cast("double").alias("logements"),
        quoted("P21_RP").cast("double").alias("residences_principales"),
        quoted("P21_RP_LOCHLMV").cast("double").alias("locataires_hlm"),
        quoted("P21_APPART").cast("double").alias("appartements"),
    )


def district_prices(silver: DataFrame) -> DataFrame:
    """Sales and exact lower median price per m² per district, all years."""
    return sales_and_median(silver, ["Arrondissement"]).select("Arrondissement", "n_sales", "median_prix_m2")


def housing_profile(census: DataFrame, records: DataFrame, sales: DataFrame) -> DataFrame:
    """The profile of each census district, from the census and the rows of both silver tables."""
    stock = census_districts(census).select("Arrondissement", "logements")
    housing = H.housing_by_district(records).select("Arrondissement", "total_logements")
    out = stock.join(housing, "Arrondissement", "left").join(district_prices(sales), "Arrondissement", "left")
    per_1000 = F.when(F.col("logements") != 0, F.lit(1000.0) * F.col("total_logements") / F.col("logements"))
    return out.select("Arrondissement", "logements", "total_logements", per_1000.alias("financed_per_1000"),
                      F.coalesce(F.col("n_sales"), F.lit(0)).cast("long").alias("n_sales"), "median_prix_m2")


# ---------------------------------------------------------------- queries

def load_census_housing(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The landed census housing table, typed: text codes, double dwelling counts."""
    return typed_census(read_table(spark, bronze_dir, CENSUS))


def census_dwellings_by_district(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """All dwellings, main residences, social tenants and flats of each Paris district."""
    return census_districts(read_table(spark, bronze_dir, CENSUS))


def social_housing_vs_price_by_district(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Financed social dwellings next to sales and median price per m², per district."""
    housing = H.housing_by_district(H.kept_records(read_table(spark, bronze_dir, HOUSING)))
    prices = district_prices(T.clean_transaction_rows(read_table(spark, bronze_dir, MUTATIONS)))
    out = housing.join(prices, "Arrondissement", "full")
    return out.select("Arrondissement", "n_records", "total_logements",
                      F.coalesce(F.col("n_sales"), F.lit(0)).cast("long").alias("n_sales"), "median_prix_m2")


def district_housing_profile(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """One row per census district: dwellings, financed social dwellings and sale prices."""
    return housing_profile(read_table(spark, bronze_dir, CENSUS), H.kept_records(read_table(spark, bronze_dir, HOUSING)),
                           T.clean_transaction_rows(read_table(spark, bronze_dir, MUTATIONS)))


def sales_per_thousand_dwellings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Distinct sales per thousand census dwellings for every commune with a sale."""
    lines = read_table(spark, bronze_dir, MUTATIONS).where(quoted("nature_mutation") == F.lit(T.SALE))
    sales = normalize_nulls(lines.select("id_mutation", "code_commune"), ["code_commune"]).distinct()
    per_code = sales.groupBy("code_commune").agg(F.count(F.lit(1)).alias("n_sales"))
    census = typed_census(read_table(spark, bronze_dir, CENSUS)).select("CODGEO", "LIBGEO", "P21_LOG")
    out = per_code.join(census, per_code["code_commune"] == census["CODGEO"])
    rate = F.when(F.col("P21_LOG") != 0, F.lit(1000.0) * F.col("n_sales") / F.col("P21_LOG"))
    return out.select("CODGEO", "LIBGEO", "n_sales", F.col("P21_LOG").alias("logements"), rate.alias("sales_per_1000"))


def price_m2_by_commune_year(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Sales and median price per m² for every commune and year, named from the census."""
    rows = T.national_transaction_rows(read_table(spark, bronze_dir, MUTATIONS))
    stats = sales_and_median(rows, ["code_commune", "annee_mutation"])
    names = typed_census(read_table(spark, bronze_dir, CENSUS)).select(
        F.col("CODGEO").alias("__code"), "LIBGEO")
    out = stats.join(names, stats["code_commune"] == names["__code"], "left")
    return out.select("code_commune", "LIBGEO", "annee_mutation", "n_sales", "n_priced", "median_prix_m2")


def transaction_summary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """One row per transaction gathering its distinct lines."""
    bronze = read_table(spark, bronze_dir, MUTATIONS)
    columns = [c for c in bronze.columns if c not in ("_source_file", "_ingested_at")]
    numeric = ["valeur_fonciere", "surface_reelle_bati", "surface_terrain", "nombre_lots", "nombre_pieces_principales"]
    keyed = with_copy_keys(normalize_nulls(bronze.select(*columns)), numeric)
    keys = copy_key_names(columns, numeric)
    # the distinct lines of a transaction are few, so they are gathered once and counted in place
    lines = keyed.groupBy("id_mutation").agg(F.collect_set(F.struct(*[quoted(k) for k in keys])).alias("lines"))
    area, price = (numeric_key_columns(c)[0] for c in ("surface_reelle_bati", "valeur_fonciere"))
    premises = ["Appartement", "Maison", "Local industriel. commercial ou assimilé"]

    def present(field: str) -> F.Column:
        return F.filter(F.col("lines").getField(field), lambda value: value.isNotNull())

    return lines.select(
        "id_mutation",
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.array_distinct(present("id_parcelle"))).cast("long").alias("n_parcels"),
        F.size(F.filter(present("type_local"), lambda value: value.isin(premises))).cast("long").alias("n_premises"),
        F.when(F.size(present(area)) > 0, F.aggregate(present(area), F.lit(0.0), lambda total, value: total + value)).alias("total_surface_bati"),
        F.array_max(present(price)).alias("valeur_fonciere"),
        F.size(F.array_distinct(present(price))).cast("long").alias("n_prices"),
        F.array_min(F.transform(present("date_mutation"), iso_date)).alias("date_mutation"),
    )


def repeat_sales(bronze: DataFrame) -> DataFrame:
    """Sales (parcel, transaction) with their earliest valid date and largest numeric price."""
    sold = bronze.where(quoted("nature_mutation") == F.lit(T.SALE))
    rows = normalize_nulls(sold.select("id_parcelle", "id_mutation", "date_mutation", "valeur_fonciere"))
    date, price = iso_date(quoted("date_mutation")), to_number(quoted("valeur_fonciere"))
    usable = rows.where(quoted("id_parcelle").isNotNull() & date.isNotNull() & price.isNotNull())
    return usable.groupBy("id_parcelle", "id_mutation").agg(F.min(date).alias("date"), F.max(price).alias("price"))


def repeat_sales_pairs(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Each sale of a parcel paired with the sale just before it (by date, then transaction id)."""
    return paired_sales(repeat_sales(read_table(spark, bronze_dir, MUTATIONS)))


def paired_sales(sales: DataFrame) -> DataFrame:
    """The pairs of successive sales among the rows of ``repeat_sales``.

    The pairing is skew-safe: a parcel sold very often is spread over many
    tasks (``cadastra.operators.sequence``).
    """
    prev = previous_in_order(sales, "id_parcelle", ["date", "id_mutation"], ["price"])
    return prev.where(F.col("prev_id_mutation").isNotNull()).select(
        "id_parcelle", F.col("prev_id_mutation").alias("id_mutation_prev"), F.col("id_mutation").alias("id_mutation_next"),
        F.col("prev_date").alias("date_prev"), F.col("date").alias("date_next"),
        F.col("prev_price").alias("price_prev"), F.col("price").alias("price_next"),
        F.datediff("date", "prev_date").cast("int").alias("days_between"))


# ---------------------------------------------------------------- approximate reports

def approx_distinct_parcels_by_district(spark: SparkSession, bronze_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct parcels sold per Paris district and year (HyperLogLog++)."""
    rows = normalize_nulls(read_table(spark, bronze_dir, MUTATIONS).select(
        "code_departement", "code_commune", "id_parcelle", "date_mutation"),
        ["code_commune", "date_mutation"])
    district = district_suffix_or_null(quoted("code_commune"))
    kept = rows.where((quoted("code_departement") == F.lit(T.PARIS)) & quoted("code_commune").isNotNull()
                      & quoted("id_parcelle").isNotNull() & district.isNotNull())
    return kept.groupBy(district.alias("Arrondissement"),
                        F.year(iso_date(quoted("date_mutation"))).alias("annee_mutation")).agg(
        F.approx_count_distinct("id_parcelle", rsd).alias("approx_parcels"))


def approx_distinct_transactions_by_department(spark: SparkSession, bronze_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct transactions per department and release."""
    rows = read_table(spark, bronze_dir, MUTATIONS)
    return rows.groupBy(quoted("code_departement"), release_of(quoted("_source_file")).alias("release")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id_mutation", rsd).alias("approx_transactions"))


def approx_median_price_m2_by_district_year(spark: SparkSession, bronze_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact priced counts and approximate median price per m² per district and year."""
    rows = T.clean_transaction_rows(read_table(spark, bronze_dir, MUTATIONS))
    return rows.groupBy("Arrondissement", "annee_mutation").agg(
        F.count_if(_finite()).alias("n_priced"),
        F.percentile_approx(F.when(_finite(), F.col(PRICE)), 0.5, accuracy).alias("approx_median_prix_m2"))


def approx_price_m2_quantiles_by_department(spark: SparkSession, bronze_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of price per m² per department, all years."""
    rows = T.national_transaction_rows(read_table(spark, bronze_dir, MUTATIONS))
    agg = rows.groupBy("code_departement").agg(
        F.count_if(_finite()).alias("n_priced"),
        F.percentile_approx(F.when(_finite(), F.col(PRICE)), [0.25, 0.5, 0.75, 0.9], accuracy).alias("__q"))
    return agg.select("code_departement", "n_priced",
                      *[F.col("__q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])])


def approx_top_streets_by_sales(spark: SparkSession, bronze_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` streets with the most sale lines nationwide.

    Counting every street is one partially aggregated shuffle; the top cut
    is taken per partition and merged (no global sort), so the counts are
    exact, well within the tolerance of an approximate heavy-hitter sketch.
    """
    rows = read_table(spark, bronze_dir, MUTATIONS).where(
        (quoted("nature_mutation") == F.lit(T.SALE)) & quoted("code_commune").isNotNull()
        & quoted("adresse_nom_voie").isNotNull())
    counts = rows.groupBy("code_commune", "adresse_nom_voie").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), "code_commune", "adresse_nom_voie").limit(top)


def sample_paris_sales_by_district(spark: SparkSession, bronze_dir: str, fraction: float = 0.01,
                                   seed: int = 42) -> DataFrame:
    """Bernoulli sample of the transactions silver rows, the same rate in every district.

    Each silver row comes from one distinct duplicate class; the class key is
    hashed with the seed, so the sample does not depend on partitioning or
    row order and the same seed always gives the same rows.
    """
    bronze = read_table(spark, bronze_dir, MUTATIONS)
    scoped = T.single_lot_sales(T.transaction_text(bronze))
    classes = T.collapsed_transactions(normalize_nulls(scoped, T.TRANSACTION_COLUMNS), None)
    keys = copy_key_names(T.TRANSACTION_COLUMNS, T.TRANSACTION_NUMERIC)
    h = F.xxhash64(*[quoted(k) for k in keys], F.lit(seed))
    u = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2 ** 63)))
    return T.typed_detail(classes.where(u < F.lit(fraction))).select(*T.SILVER_COLUMNS)


# ---------------------------------------------------------------- the result in plain SQL

_CENSUS_DISTRICT_WHERE = f"regexp_matches(CODGEO, '{PARIS_DISTRICT_CODE}')"

LOAD_CENSUS_HOUSING_SQL = ("SELECT CODGEO, LIBGEO, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CENSUS_COUNTS)
                           + " FROM recensement_logement")

CENSUS_DWELLINGS_BY_DISTRICT_SQL = f"""SELECT CAST(right(CODGEO, 2) AS INTEGER) AS Arrondissement,
       CAST(P21_LOG AS DOUBLE) AS logements, CAST(P21_RP AS DOUBLE) AS residences_principales,
       CAST(P21_RP_LOCHLMV AS DOUBLE) AS locataires_hlm, CAST(P21_APPART AS DOUBLE) AS appartements
FROM recensement_logement WHERE {_CENSUS_DISTRICT_WHERE}"""

_DISTRICT_PRICES_SQL = f"""SELECT c.Arrondissement, c.n_sales, m.med AS median_prix_m2
FROM (SELECT Arrondissement, count(*) AS n_sales FROM ({T.CLEAN_TRANSACTIONS_SQL}) t GROUP BY 1) c
LEFT JOIN {q.quantile_from(T.CLEAN_TRANSACTIONS_SQL, ["Arrondissement"], "prix_m2", {"med": (1, 2)})} m
  ON c.Arrondissement = m.Arrondissement"""

SOCIAL_HOUSING_VS_PRICE_BY_DISTRICT_SQL = f"""SELECT coalesce(h.Arrondissement, p.Arrondissement) AS Arrondissement,
       h.n_records, h.total_logements, coalesce(p.n_sales, 0) AS n_sales, p.median_prix_m2
FROM ({H.SOCIAL_HOUSING_BY_DISTRICT_SQL}) h FULL OUTER JOIN ({_DISTRICT_PRICES_SQL}) p
  ON h.Arrondissement = p.Arrondissement"""

DISTRICT_HOUSING_PROFILE_SQL = f"""SELECT c.Arrondissement, c.logements, h.total_logements,
       CASE WHEN c.logements <> 0 THEN 1000.0 * h.total_logements / c.logements END AS financed_per_1000,
       coalesce(p.n_sales, 0) AS n_sales, p.median_prix_m2
FROM ({CENSUS_DWELLINGS_BY_DISTRICT_SQL}) c
LEFT JOIN ({H.SOCIAL_HOUSING_BY_DISTRICT_SQL}) h ON h.Arrondissement = c.Arrondissement
LEFT JOIN ({_DISTRICT_PRICES_SQL}) p ON p.Arrondissement = c.Arrondissement"""

SALES_PER_THOUSAND_DWELLINGS_SQL = f"""SELECT r.CODGEO, r.LIBGEO, s.n_sales, CAST(r.P21_LOG AS DOUBLE) AS logements,
       CASE WHEN r.P21_LOG <> 0 THEN 1000.0 * s.n_sales / r.P21_LOG END AS sales_per_1000
FROM (SELECT code_commune, count(*) AS n_sales FROM (
        SELECT DISTINCT id_mutation, {q.tok('code_commune')} AS code_commune FROM mutations
        WHERE {q.tok('nature_mutation')} = 'Vente') d GROUP BY 1) s
JOIN recensement_logement r ON r.CODGEO = s.code_commune"""

_COMMUNE_YEAR_SQL = f"""SELECT c.code_commune, c.annee_mutation, c.n_sales, c.n_priced, m.med AS median_prix_m2
FROM (SELECT code_commune, annee_mutation, count(*) AS n_sales,
             count(*) FILTER (WHERE {q.finite('prix_m2')}) AS n_priced
      FROM ({T.NATIONAL_TRANSACTIONS_SQL}) t GROUP BY 1, 2) c
LEFT JOIN {q.quantile_from(T.NATIONAL_TRANSACTIONS_SQL, ["code_commune", "annee_mutation"], "prix_m2", {"med": (1, 2)})} m
  ON c.code_commune IS NOT DISTINCT FROM m.code_commune AND c.annee_mutation IS NOT DISTINCT FROM m.annee_mutation"""

PRICE_M2_BY_COMMUNE_YEAR_SQL = f"""SELECT s.code_commune, r.LIBGEO, s.annee_mutation, s.n_sales, s.n_priced, s.median_prix_m2
FROM ({_COMMUNE_YEAR_SQL}) s LEFT JOIN recensement_logement r ON r.CODGEO = s.code_commune"""

_TS_COLS = ["id_mutation", "date_mutation", "numero_disposition", "nature_mutation", "valeur_fonciere",
            "adresse_numero", "adresse_suffixe", "adresse_nom_voie", "adresse_code_voie", "code_postal",
            "code_commune", "nom_commune", "code_departement", "id_parcelle", "nombre_lots", "type_local",
            "surface_reelle_bati", "nombre_pieces_principales", "surface_terrain", "longitude", "latitude"]
_TS_NUM = ["valeur_fonciere", "surface_reelle_bati", "surface_terrain", "nombre_lots", "nombre_pieces_principales"]
_TS_KEYED = ", ".join(
    [c for c in _TS_COLS if c not in _TS_NUM]
    + [f"{q.num(c)} AS n_{c}, CASE WHEN {q.num(c)} IS NULL THEN {c} END AS t_{c}" for c in _TS_NUM])

TRANSACTION_SUMMARY_SQL = f"""SELECT id_mutation, count(*) AS n_lines, count(DISTINCT id_parcelle) AS n_parcels,
       count(*) FILTER (WHERE type_local IN ('Appartement', 'Maison', 'Local industriel. commercial ou assimilé')) AS n_premises,
       sum(n_surface_reelle_bati) AS total_surface_bati, max(n_valeur_fonciere) AS valeur_fonciere,
       count(DISTINCT n_valeur_fonciere) AS n_prices, min({q.iso_date('date_mutation')}) AS date_mutation
FROM (SELECT DISTINCT {_TS_KEYED}
      FROM (SELECT {", ".join(f"{q.tok(c)} AS {c}" for c in _TS_COLS)} FROM mutations) m) l
GROUP BY id_mutation"""

REPEAT_SALES_PAIRS_SQL = f"""SELECT id_parcelle, id_mutation_prev, id_mutation AS id_mutation_next, date_prev, date AS date_next,
       price_prev, price AS price_next, CAST(date - date_prev AS INTEGER) AS days_between
FROM (SELECT *, lag(id_mutation) OVER w AS id_mutation_prev, lag(date) OVER w AS date_prev,
             lag(price) OVER w AS price_prev
      FROM (SELECT id_parcelle, id_mutation, min(d) AS date, max(p) AS price
            FROM (SELECT {q.tok('id_parcelle')} AS id_parcelle, {q.tok('id_mutation')} AS id_mutation,
                         {q.iso_date(q.tok('date_mutation'))} AS d, {q.num(q.tok('valeur_fonciere'))} AS p,
                         {q.tok('nature_mutation')} AS nature FROM mutations) r
            WHERE nature = 'Vente' AND id_parcelle IS NOT NULL AND d IS NOT NULL AND p IS NOT NULL
            GROUP BY 1, 2) s
      WINDOW w AS (PARTITION BY id_parcelle ORDER BY date, id_mutation)) x
WHERE id_mutation_prev IS NOT NULL"""
