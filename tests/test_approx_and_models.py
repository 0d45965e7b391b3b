"""Approximate reports within their error bounds, the sample, and the price models."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cadastra.functions import NULL_TOKENS
from cadastra.plans import market, models, prices, transactions
from tests.support import duck


def test_approx_distinct_within_five_percent(spark, small):
    con = duck(small)
    exact = dict(((r[0], r[1]), r[2]) for r in con.sql(
        "SELECT code_departement, split_part(_source_file, '/', 2), count(DISTINCT id_mutation) "
        "FROM mutations GROUP BY 1, 2").fetchall())
    got = market.approx_distinct_transactions_by_department(spark, small).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r.code_departement, r.release)]
        assert abs(r.approx_transactions - want) <= 0.05 * want + 1e-9


def test_approx_median_rank_within_tolerance(spark, small):
    rows = transactions.clean_transactions_rows_query(spark, small).where(
        F.col("prix_m2").isNotNull() & ~F.col("prix_m2").isin(math.inf, -math.inf)).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.Arrondissement, r.annee_mutation), []).append(r.prix_m2)
    for r in market.approx_median_price_m2_by_district_year(spark, small).collect():
        vs = sorted(groups.get((r.Arrondissement, r.annee_mutation), []))
        assert r.n_priced == len(vs)
        if not vs:
            assert r.approx_median_prix_m2 is None
            continue
        k = math.ceil(len(vs) / 2)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.approx_median_prix_m2]
        assert ranks and min(abs(i - k) for i in ranks) <= 0.01 * len(vs) + 1


def test_top_streets_hold_every_heavy_street(spark, small):
    con = duck(small)
    counts = con.sql("SELECT code_commune, adresse_nom_voie, count(*) FROM mutations WHERE nature_mutation = 'Vente' "
                     "AND code_commune IS NOT NULL AND adresse_nom_voie IS NOT NULL GROUP BY 1, 2").fetchall()
    total = sum(c for _, _, c in counts)
    got = {(r.code_commune, r.adresse_nom_voie): r.approx_count
           for r in market.approx_top_streets_by_sales(spark, small).collect()}
    true = {(a, b): c for a, b, c in counts}
    assert len(got) <= 100
    for street, c in true.items():
        if c > 0.01 * total:
            assert street in got
    for street, c in got.items():
        assert true[street] <= c <= true[street] + 0.0005 * total


def test_sample_is_a_stable_sub_bag(spark, data_dir):
    area = f"{data_dir}/sf0.01"
    one = market.sample_paris_sales_by_district(spark, area).collect()
    two = market.sample_paris_sales_by_district(spark, area).collect()
    assert sorted(map(repr, one)) == sorted(map(repr, two))
    full = {}
    for r in transactions.clean_transactions_rows_query(spark, area).collect():
        full[repr(r)] = full.get(repr(r), 0) + 1
    kept = {}
    for r in one:
        kept[repr(r)] = kept.get(repr(r), 0) + 1
    assert all(full.get(k, 0) >= v for k, v in kept.items())
    n = sum(full.values())
    assert abs(len(one) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    per_district, kept_per_district = {}, {}
    for r in transactions.clean_transactions_rows_query(spark, area).collect():
        per_district[r.Arrondissement] = per_district.get(r.Arrondissement, 0) + 1
    for r in one:
        kept_per_district[r.Arrondissement] = kept_per_district.get(r.Arrondissement, 0) + 1
    for district, count in per_district.items():
        kept = kept_per_district.get(district, 0)
        assert abs(kept - 0.01 * count) <= 4 * math.sqrt(count * 0.01 * 0.99) + 1


def test_repeat_sales_solver_matches_least_squares():
    stats = pd.DataFrame({"Arrondissement": 3, "y0": [2019, 2019, 2020, 2021, 2019],
                          "y1": [2020, 2021, 2021, 2022, 2022], "n": [4, 2, 3, 5, 1],
                          "s": [0.2, 0.5, 0.9, 0.4, 1.1]})
    got = models.solve_index(stats)
    years = [2019, 2020, 2021, 2022]
    rows, target, weights = [], [], []
    for _, r in stats.iterrows():
        x = np.zeros(len(years) - 1)
        if r.y1 != years[0]:
            x[years.index(r.y1) - 1] += 1
        if r.y0 != years[0]:
            x[years.index(r.y0) - 1] -= 1
        rows.append(x * math.sqrt(r.n))
        target.append(r.s / r.n * math.sqrt(r.n))
    beta = np.linalg.lstsq(np.array(rows), np.array(target), rcond=None)[0]
    want = 100 * np.exp(np.concatenate([[0.0], beta]))
    assert np.allclose(got["price_index"].to_numpy(), want, rtol=1e-8)


def test_price_model_beats_the_mean_on_held_out_rows(spark, data_dir):
    area = f"{data_dir}/sf0.01"
    silver = transactions.clean_transactions_rows_query(spark, area).where(
        (F.col("prix_m2") > 0) & ~F.col("prix_m2").isin(math.inf))
    train, test = silver.randomSplit([0.8, 0.2], seed=3)
    model = models.fit_price_model(train)
    scored = models.predict_prices(model, test).select(
        F.log("prix_m2").alias("y"), F.log("predicted_prix_m2").alias("p")).toPandas()
    mean = np.log(train.select("prix_m2").toPandas()["prix_m2"]).mean()
    model_err = np.mean((scored.y - scored.p) ** 2)
    mean_err = np.mean((scored.y - mean) ** 2)
    assert model_err < mean_err


def test_percent_rank_laws(spark, small):
    rows = prices.sale_price_percentile_in_district(spark, small).collect()
    assert all(0.0 <= r.percent_rank <= 1.0 for r in rows)
    cheapest = {}
    for r in rows:
        key = (r.Arrondissement, r.annee_mutation)
        cheapest[key] = min(cheapest.get(key, math.inf), r.prix_m2)
    assert all(r.percent_rank == 0.0 for r in rows if r.prix_m2 == cheapest[(r.Arrondissement, r.annee_mutation)])


def test_approx_parcels_within_five_percent(spark, data_dir):
    area = f"{data_dir}/sf0.01"
    exact = {}
    rows = spark.read.parquet(f"{area}/mutations.parquet").where("code_departement = '75'").select(
        "code_commune", "id_parcelle", "date_mutation").collect()
    for r in rows:
        code, parcel = r.code_commune, r.id_parcelle
        if code is None or parcel is None or code in NULL_TOKENS or parcel in NULL_TOKENS \
                or len(code) < 2 or not code[-2:].isdigit():
            continue
        date = "" if r.date_mutation in NULL_TOKENS else (r.date_mutation or "")
        year = int(date[:4]) if len(date) == 10 and date[4] == "-" and date[:4].isdigit() else None
        exact.setdefault((int(code[-2:]), year), set()).add(parcel)
    got = {(r.Arrondissement, r.annee_mutation): r.approx_parcels
           for r in market.approx_distinct_parcels_by_district(spark, area).collect()}
    assert set(got) >= {k for k in exact if k[1] is not None}
    for key, parcels in exact.items():
        if key in got:
            assert abs(got[key] - len(parcels)) <= 0.05 * len(parcels) + 1


def test_approx_department_quantiles_are_ordered_and_close(spark, small):
    rows = transactions.national_transaction_rows(spark.read.parquet(f"{small}/mutations.parquet")).collect()
    values = {}
    for r in rows:
        if r.prix_m2 is not None and math.isfinite(r.prix_m2):
            values.setdefault(r.code_departement, []).append(r.prix_m2)
    for r in market.approx_price_m2_quantiles_by_department(spark, small).collect():
        vs = sorted(values.get(r.code_departement, []))
        assert r.n_priced == len(vs)
        if not vs:
            assert r.q50 is None
            continue
        assert r.q25 <= r.q50 <= r.q75 <= r.q90
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            k = math.ceil(q * len(vs))
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(i - k) for i in ranks) <= 0.01 * len(vs) + 1


def test_pair_statistics_match_the_pairs(spark, data_dir):
    """Successive sales among those with a positive price, grouped by district and pair of years."""
    area = f"{data_dir}/sf0.01"
    positive_pairs = market.REPEAT_SALES_PAIRS_SQL.replace("AND p IS NOT NULL", "AND p > 0")
    assert positive_pairs != market.REPEAT_SALES_PAIRS_SQL
    pairs = duck(area).sql(f"""
        SELECT CAST(substr(id_parcelle, 4, 2) AS INTEGER) AS a, year(date_prev) AS y0, year(date_next) AS y1,
               count(*) AS n, sum(ln(price_next / price_prev)) AS s
        FROM ({positive_pairs}) p
        WHERE regexp_matches(id_parcelle, '^751(0[1-9]|1[0-9]|20)') AND year(date_prev) <> year(date_next)
        GROUP BY 1, 2, 3""").fetchall()
    want = {(a, y0, y1): (n, round(s, 9)) for a, y0, y1, n, s in pairs}
    got = {(r.Arrondissement, r.y0, r.y1): (r.n, round(r.s, 9))
           for r in models.pair_statistics(spark.read.parquet(f"{area}/mutations.parquet")).collect()}
    assert got == want


def test_department_index_matches_its_pair_statistics(spark, data_dir):
    area = f"{data_dir}/sf0.01"
    index = {(r.code_departement, r.year): (r.price_index, r.n_pairs)
             for r in models.repeat_sales_index_by_department(spark, area).collect()}
    stats = models.area_pair_statistics(spark.read.parquet(f"{area}/mutations.parquet"), "code_departement",
                                        models.department_of_parcel).toPandas()
    assert {"75", "2A"} & {d for d, _ in index}
    for dep, group in stats.groupby("code_departement"):
        solved = models.solve_index(group.reset_index(drop=True))
        for _, r in solved.iterrows():
            got = index[(dep, r.year)]
            assert math.isclose(got[0], r.price_index, rel_tol=1e-9) and got[1] == r.n_pairs
