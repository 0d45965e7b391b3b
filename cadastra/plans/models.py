"""Price models over the transactions silver rows.

- ``price_m2_model``: a linear model of the log price per square metre on
  district, year, premises type and rooms (one-hot), fitted with Spark ML's
  distributed solver and applied to every silver row.
- ``repeat_sales_price_index``: a repeat-sales index per district.  Pairs of
  successive sales of the same parcel are reduced, with a distributed
  aggregation, to sufficient statistics per (district, first year, second
  year); the index of each district is then solved iteratively
  (Gauss-Seidel on the normal equations) on those statistics, whose size is
  bounded by the number of year pairs, not by the number of sales.  Sales
  are paired skew-safely (``cadastra.operators.sequence``).
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions import is_finite
from cadastra.operators.pinning import pin
from cadastra.operators.sequence import previous_in_order
from cadastra.plans import transactions as T
from cadastra.plans.market import repeat_sales
from cadastra.sources.bronze import MUTATIONS, read_table

# The per-district solver runs inside Python tasks; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ["Arrondissement", "annee_mutation", "type_local", "nombre_pieces_principales"]
INDEX_SCHEMA = "Arrondissement INT, year INT, price_index DOUBLE, n_pairs BIGINT"


def fit_price_model(silver: DataFrame, reg_param: float = 0.01):
    """Fit the log-price model on the silver rows with a finite positive price."""
    train = silver.where(is_finite(F.col("prix_m2")) & (F.col("prix_m2") > 0)).withColumn(
        "label", F.log(F.col("prix_m2")))
    return feature_pipeline(reg_param).fit(with_feature_text(train))


def with_feature_text(df: DataFrame) -> DataFrame:
    """Categorical features as text, nulls as their own category."""
    return df.withColumns({f"__f_{c}": F.coalesce(F.col(c).cast("string"), F.lit("(missing)")) for c in FEATURES})


def feature_pipeline(reg_param: float) -> Pipeline:
    indexer = StringIndexer(inputCols=[f"__f_{c}" for c in FEATURES], outputCols=[f"__i_{c}" for c in FEATURES], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"__i_{c}" for c in FEATURES], outputCols=[f"__o_{c}" for c in FEATURES],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"__o_{c}" for c in FEATURES], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", predictionCol="__log_pred",
                                  regParam=reg_param, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, regression])


def predict_prices(model, silver: DataFrame) -> DataFrame:
    """The silver rows with ``predicted_prix_m2``."""
    scored = model.transform(with_feature_text(silver))
    return scored.select(*T.SILVER_COLUMNS, F.exp("__log_pred").alias("predicted_prix_m2"))


def price_m2_model(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every silver row with the price per m² predicted from district, year, type and rooms."""
    silver = pin(T.clean_transaction_rows(read_table(spark, bronze_dir, MUTATIONS)))  # read by every step of the fit
    return predict_prices(fit_price_model(silver), silver)


# ---------------------------------------------------------------- repeat-sales index

def department_of_parcel(parcel: F.Column) -> F.Column:
    """Department of a cadastral parcel id, from its commune-code prefix (three characters overseas, 97x)."""
    return F.when(parcel.startswith("97"), F.substring(parcel, 1, 3)).otherwise(F.substring(parcel, 1, 2))


def area_pair_statistics(bronze: DataFrame, area: str, area_of: Callable[[F.Column], F.Column],
                         keep: F.Column | None = None) -> DataFrame:
    """Per (area, first year, second year): pairs of successive positive-price sales and sum of log price ratios.

    Sales without a positive price (transfers that state no market price) are
    left out before pairing, so they never break a pair of market sales.
    """
    sales = repeat_sales(bronze).where(F.col("price") > 0)
    if keep is not None:
        sales = sales.where(keep)
    prev = previous_in_order(sales, "id_parcelle", ["date", "id_mutation"], ["price"])
    pairs = prev.where(F.col("prev_date").isNotNull()).select(
        area_of(F.col("id_parcelle")).alias(area),
        F.year("prev_date").alias("y0"), F.year("date").alias("y1"),
        F.log(F.col("price") / F.col("prev_price")).alias("r"),
    ).where(F.col("y0") != F.col("y1"))
    return pairs.groupBy(area, "y0", "y1").agg(F.count(F.lit(1)).alias("n"), F.sum("r").alias("s"))


def pair_statistics(bronze: DataFrame) -> DataFrame:
    """Repeat-sale pair statistics per Paris district (parcels of communes 75101 to 75120)."""
    return area_pair_statistics(
        bronze, "Arrondissement", lambda p: F.substring(p, 4, 2).cast("int"),
        F.col("id_parcelle").rlike(r"^751(0[1-9]|1[0-9]|20)"))


def linked_years(n_years: int, y0: np.ndarray, y1: np.ndarray) -> np.ndarray:
    """Which years (by position) pairs of sales link to the first year, directly or through others."""
    linked = np.zeros(n_years, bool)
    linked[0] = True
    while True:
        reached = linked[y0] | linked[y1]
        grown = linked.copy()
        grown[y0[reached]] = grown[y1[reached]] = True
        if (grown == linked).all():
            return linked
        linked = grown


def solve_index(stats: pd.DataFrame, tolerance: float = 1e-10) -> pd.DataFrame:
    """Repeat-sales index of one area (its first year = 100), null for years that no sales link to the first.

    ``stats`` holds one area column and y0, y1, n, s.  The least-squares
    index solves a symmetric system with one row per year, by conjugate
    gradients until the residual is below ``tolerance`` of the right side; a
    system that does not get there raises.
    """
    years = np.array(sorted(set(stats["y0"]).union(stats["y1"])))
    y0, y1 = (np.searchsorted(years, stats[c].to_numpy()) for c in ("y0", "y1"))
    n, s = (stats[c].to_numpy(dtype=float) for c in ("n", "s"))
    weight = np.bincount(y0, n, len(years)) + np.bincount(y1, n, len(years))
    linked = linked_years(len(years), y0, y1)
    free = linked.copy()
    free[0] = False  # the first year is fixed at 0

    def apply(b: np.ndarray) -> np.ndarray:
        out = weight * b - np.bincount(y0, n * b[y1], len(years)) - np.bincount(y1, n * b[y0], len(years))
        return np.where(free, out, 0.0)

    target = np.where(free, np.bincount(y1, s, len(years)) - np.bincount(y0, s, len(years)), 0.0)
    scale = np.where(free, 1.0 / np.maximum(weight, 1.0), 0.0)
    b, rest = np.zeros(len(years)), target.copy()
    direction = scale * rest
    limit = tolerance * max(np.linalg.norm(target), 1e-300)
    for _ in range(20 * len(years) + 20):
        if np.linalg.norm(rest) <= limit:
            break
        image = apply(direction)
        length = (rest @ (scale * rest)) / (direction @ image)
        b, following = b + length * direction, rest - length * image
        direction = scale * following + (following @ (scale * following)) / (rest @ (scale * rest)) * direction
        rest = following
    else:
        raise ArithmeticError(f"the price index did not converge over {len(years)} years")
    area = [c for c in stats.columns if c not in ("y0", "y1", "n", "s")][0]
    return pd.DataFrame({area: stats[area].iloc[0], "year": years, "price_index": np.where(linked, 100.0 * np.exp(b), np.nan),
                         "n_pairs": weight.astype("int64")})


def solve_area(stats: pd.DataFrame) -> pd.DataFrame:
    """The index of one area from its year-pair statistics."""
    return solve_index(stats)


def repeat_sales_index(bronze: DataFrame) -> DataFrame:
    """Yearly repeat-sales price index per Paris district (first year of each district = 100)."""
    return pair_statistics(bronze).groupBy("Arrondissement").applyInPandas(solve_area, INDEX_SCHEMA)


def repeat_sales_price_index(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Yearly price index per Paris district from repeat sales of the same parcels."""
    return repeat_sales_index(read_table(spark, bronze_dir, MUTATIONS))


DEPARTMENT_INDEX_SCHEMA = "code_departement STRING, year INT, price_index DOUBLE, n_pairs BIGINT"


def repeat_sales_index_by_department(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Yearly repeat-sales price index for every department (first year of each department = 100)."""
    stats = area_pair_statistics(read_table(spark, bronze_dir, MUTATIONS), "code_departement", department_of_parcel)
    return stats.groupBy("code_departement").applyInPandas(solve_area, DEPARTMENT_INDEX_SCHEMA)
