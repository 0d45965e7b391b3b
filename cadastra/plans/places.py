"""Where Paris sales lie: prices by distance to social housing, and the areas where sales concentrate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.functions import district_suffix_or_null, is_finite, iso_date, to_number, unit_price
from cadastra.operators.cleaning import collapse_copies, normalize_nulls, null_safe_join, numeric_value, quoted, select_text_columns
from cadastra.operators.graph import connected_components
from cadastra.operators.nearest import EARTH_RADIUS_M, distance_to_nearest
from cadastra.operators.pinning import pin
from cadastra.plans import sqltext as q
from cadastra.plans import transactions as T
from cadastra.plans.prices import sales_and_median
from cadastra.sources.bronze import HOUSING, MUTATIONS, read_table

POSITION = ["longitude", "latitude"]

#: Width of a distance band, in metres.
BAND_M = 100

#: Map cells are this part of a degree wide and high: about 550 m from south to north.
CELLS_A_DEGREE = 200

#: One in so many map cells is busy.
BUSY_PART = 10


def located_sales(bronze: DataFrame) -> DataFrame:
    """Single-lot Paris sales with their position: Arrondissement, date_mutation, type_local, lon, lat, prix_m2.

    The rules are those of the cleaning job, but two lines are copies only if
    their positions agree too, and a commune code without a district gives a
    null district.  ``lon`` and ``lat`` are both null unless both are finite.
    """
    columns, numbers = T.TRANSACTION_COLUMNS + POSITION, T.TRANSACTION_NUMERIC + POSITION
    rows = normalize_nulls(T.single_lot_sales(select_text_columns(bronze, columns)), columns)
    sales = T.priced_classes(collapse_copies(rows, columns, numbers, None))
    placed = is_finite(numeric_value("longitude")) & is_finite(numeric_value("latitude"))
    return sales.select(
        district_suffix_or_null(quoted("code_commune")).alias("Arrondissement"), iso_date(quoted("date_mutation")).alias("date_mutation"), quoted("type_local"),
        F.when(placed, numeric_value("longitude")).alias("lon"), F.when(placed, numeric_value("latitude")).alias("lat"),
        unit_price(numeric_value("valeur_fonciere"), numeric_value("surface_reelle_bati")).alias("prix_m2"))


def programme_positions(housing: DataFrame) -> DataFrame:
    """Distinct positions of the programmes whose ``geo_point_2d`` holds two finite numbers: lat, lon."""
    parts = F.split(quoted("geo_point_2d"), ",", -1)
    pairs = housing.where(F.size(parts) == 2).select(to_number(parts[0]).alias("lat"), to_number(parts[1]).alias("lon"))
    return pairs.where(is_finite("lat") & is_finite("lon")).select((F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon")).distinct()


def price_m2_by_distance_to_social_housing(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Sales and median price per m² by district and distance to the nearest financed programme, in bands of 100 m."""
    sales = located_sales(read_table(spark, bronze_dir, MUTATIONS))
    distances = distance_to_nearest(sales.where("lat IS NOT NULL"), programme_positions(read_table(spark, bronze_dir, HOUSING)))
    band = (F.floor(F.col("distance") / BAND_M) * BAND_M).cast("long")
    banded = null_safe_join(sales, distances, ["lat", "lon"], "left").withColumn("distance_band", band)
    return sales_and_median(banded, ["Arrondissement", "distance_band"])


def busy_cells(sales: DataFrame) -> DataFrame:
    """Map cells where sales concentrate: cell, lat_cell, lon_cell.

    A cell is busy when fewer than a tenth of all cells with sales have more
    sales.  ``cell`` numbers the cells from south to north, then west to east.
    """
    sizes = sales.groupBy("cell", "lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("n"))
    # a row for each number of sales that some cell has: few, however many cells there are
    ranks = sizes.groupBy(F.col("n").alias("of_n")).agg(F.count(F.lit(1)).alias("cells"))
    whole = Window.partitionBy()
    ranks = ranks.select("of_n", (F.sum("cells").over(Window.orderBy(F.desc("of_n"))) - F.col("cells")).alias("above"), F.sum("cells").over(whole).alias("all"))
    return sizes.join(ranks, F.col("n") == F.col("of_n")).where(F.col("above") * BUSY_PART < F.col("all")).select("cell", "lat_cell", "lon_cell")


def busy_sale_areas(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Connected areas of the busiest map cells, with their sales and median price per m²."""
    placed = located_sales(read_table(spark, bronze_dir, MUTATIONS)).where("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    row, column = (F.floor(F.col(c) * CELLS_A_DEGREE).cast("long") for c in ("lat", "lon"))
    stride = 1000 * CELLS_A_DEGREE
    sales = pin(placed.select("prix_m2", row.alias("lat_cell"), column.alias("lon_cell"), (row * stride + column).alias("cell")))
    busy = pin(busy_cells(sales))
    steps = [up * stride + right for up in (-1, 0, 1) for right in (-1, 0, 1)]
    beside = busy.select("cell", F.explode(F.array(*[F.col("cell") + step for step in steps])).alias("next"))
    edges = beside.join(busy.select(F.col("cell").alias("busy")), F.col("next") == F.col("busy")).select(F.col("cell").alias("a"), F.col("next").alias("b"))
    areas = connected_components(edges).withColumnRenamed("node", "in_cell")
    stats = sales_and_median(sales.join(areas, F.col("cell") == F.col("in_cell")), ["component"])
    counts = areas.groupBy(F.col("component").alias("of")).agg(F.count(F.lit(1)).alias("n_cells"))
    first = busy.select("cell", "lat_cell", "lon_cell")
    return (stats.join(counts, F.col("component") == F.col("of")).join(first, F.col("component") == F.col("cell"))
            .select("lat_cell", "lon_cell", "n_cells", "n_sales", "n_priced", "median_prix_m2"))


# ---------------------------------------------------------------- the result in plain SQL

_COLUMNS = T.TRANSACTION_COLUMNS + POSITION
_NUMBERS = T.TRANSACTION_NUMERIC + POSITION
_KEYS = ", ".join([c for c in _COLUMNS if c not in _NUMBERS] + [f"{q.num(c)} AS n_{c}, CASE WHEN {q.num(c)} IS NULL THEN {c} END AS t_{c}" for c in _NUMBERS])

LOCATED_SALES_SQL = f"""SELECT CASE WHEN regexp_matches(right(code_commune, 2), '^[0-9][0-9]$') THEN CAST(right(code_commune, 2) AS INTEGER) END AS Arrondissement,
       {q.iso_date('date_mutation')} AS date_mutation, type_local, n_longitude AS lon, n_latitude AS lat,
       {q.unit_price('n_valeur_fonciere', 'n_surface_reelle_bati')} AS prix_m2
FROM (SELECT DISTINCT {_KEYS} FROM (SELECT {", ".join(f"{q.tok(c)} AS {c}" for c in _COLUMNS)} FROM mutations) src) d
WHERE code_departement = '75' AND nature_mutation = 'Vente' AND n_nombre_lots = 1 AND n_valeur_fonciere IS NOT NULL AND n_surface_reelle_bati IS NOT NULL"""

PRICE_M2_BY_DISTANCE_TO_SOCIAL_HOUSING_SQL = f"""WITH programmes AS (
  SELECT DISTINCT {q.num("split_part(geo_point_2d, ',', 1)")} AS plat, {q.num("split_part(geo_point_2d, ',', 2)")} AS plon
  FROM logements_finances WHERE len(string_split(geo_point_2d, ',')) = 2),
sales AS (SELECT *, row_number() OVER () AS i FROM ({LOCATED_SALES_SQL}) l),
distances AS (
  SELECT i, min(2 * {EARTH_RADIUS_M} * asin(sqrt(least(1, pow(sin(radians(lat - plat) / 2), 2)
         + cos(radians(lat)) * cos(radians(plat)) * pow(sin(radians(lon - plon) / 2), 2))))) AS distance
  FROM sales, programmes WHERE {q.finite('lat')} AND {q.finite('lon')} AND {q.finite('plat')} AND {q.finite('plon')} GROUP BY i)
SELECT Arrondissement, CAST(floor(distance / {BAND_M}) * {BAND_M} AS BIGINT) AS distance_band, count(*) AS n_sales,
       count(*) FILTER ({q.finite('prix_m2')}) AS n_priced, quantile_disc(prix_m2, 0.5) FILTER ({q.finite('prix_m2')}) AS median_prix_m2
FROM sales LEFT JOIN distances USING (i) GROUP BY ALL"""

BUSY_SALE_AREAS_SQL = f"""WITH RECURSIVE sales AS (
  SELECT prix_m2, CAST(floor({CELLS_A_DEGREE} * lat) AS BIGINT) AS r, CAST(floor({CELLS_A_DEGREE} * lon) AS BIGINT) AS c
  FROM ({LOCATED_SALES_SQL}) l WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
cells AS (SELECT r, c, count(*) AS n FROM sales GROUP BY r, c),
busy AS (SELECT r, c FROM cells x WHERE {BUSY_PART} * (SELECT count(*) FROM cells y WHERE y.n > x.n) < (SELECT count(*) FROM cells)),
reach AS (SELECT r, c, r AS tr, c AS tc FROM busy
  UNION SELECT reach.r, reach.c, b.r, b.c FROM reach JOIN busy b ON abs(b.r - reach.tr) <= 1 AND abs(b.c - reach.tc) <= 1),
areas AS (SELECT r, c, min((tr, tc)) AS first FROM reach GROUP BY r, c)
SELECT first[1] AS lat_cell, first[2] AS lon_cell, count(DISTINCT (r, c)) AS n_cells, count(*) AS n_sales,
       count(*) FILTER ({q.finite('prix_m2')}) AS n_priced, quantile_disc(prix_m2, 0.5) FILTER ({q.finite('prix_m2')}) AS median_prix_m2
FROM sales JOIN areas USING (r, c) GROUP BY first"""
