"""Reports on small invented registers, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import gzip
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cadastra.operators.cleaning import with_copy_keys
from cadastra.plans import building, housing, market, models, prices, releases, silver, transactions
from cadastra.sources.bronze import read_csv_text
from tests.support import assert_same_bag

COLUMNS = ["id_mutation", "date_mutation", "numero_disposition", "nature_mutation", "valeur_fonciere", "adresse_numero", "adresse_suffixe",
           "adresse_nom_voie", "adresse_code_voie", "code_postal", "code_commune", "nom_commune", "code_departement", "id_parcelle", "nombre_lots",
           "type_local", "surface_reelle_bati", "nombre_pieces_principales", "surface_terrain", "longitude", "latitude", "_source_file"]
USUAL = {"date_mutation": "2021-03-10", "nature_mutation": "Vente", "valeur_fonciere": "1000", "code_commune": "75101", "code_departement": "75",
         "id_parcelle": "P1", "nombre_lots": "1", "type_local": "Appartement", "surface_reelle_bati": "1", "nombre_pieces_principales": "2",
         "_source_file": "dvf/2024-04/75.csv.gz"}
LANDED = dt.datetime(2024, 4, 1)
D = dt.date


def register(spark, folder, lines: list[dict]) -> str:
    """A bronze area whose transaction register holds the given lines; columns left out have their usual value."""
    rows = [tuple((USUAL | {"id_mutation": f"m{i}"} | line).get(c) for c in COLUMNS) + (line.get("_ingested_at", LANDED),) for i, line in enumerate(lines)]
    schema = ", ".join(f"{c} STRING" for c in COLUMNS) + ", _ingested_at TIMESTAMP_NTZ"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/mutations.parquet")
    return str(folder)


def test_repeat_sales_pairs(spark, tmp_path):
    area = register(spark, tmp_path, [
        {"id_mutation": "a", "date_mutation": "2020-01-01", "valeur_fonciere": "100"},
        {"id_mutation": "a", "date_mutation": "2020-01-05", "valeur_fonciere": "150"},
        {"id_mutation": "c", "date_mutation": "2020-01-11", "valeur_fonciere": "200"},
        {"id_mutation": "b", "date_mutation": "2020-01-11", "valeur_fonciere": "300"},
        {"id_mutation": "d", "date_mutation": "2020-02-30"}, {"id_mutation": "e", "nature_mutation": "Echange"},
        {"id_mutation": "f", "id_parcelle": None}, {"id_mutation": "g", "id_parcelle": "P2"}])
    assert_same_bag(market.repeat_sales_pairs(spark, area), [
        ("P1", "a", "b", D(2020, 1, 1), D(2020, 1, 11), 150.0, 300.0, 10), ("P1", "b", "c", D(2020, 1, 11), D(2020, 1, 11), 300.0, 200.0, 0)])


def test_landing_by_release(spark, tmp_path):
    later = dt.datetime(2024, 10, 1)
    new = {"_source_file": "dvf/2024-10/13.csv.gz", "_ingested_at": later, "code_departement": "13"}
    area = register(spark, tmp_path, [
        {"id_mutation": "a", "date_mutation": "2021-01-01"}, {"id_mutation": "a", "date_mutation": "2021-06-01"}, {"date_mutation": None, "code_departement": None},
        new | {"date_mutation": "2021-06-01"}, new | {"date_mutation": "2021-06-02"}, new | {"date_mutation": "02/06/2021"}])
    assert_same_bag(releases.landing_by_release(spark, area), [
        ("2024-04", 3, 2, 1, LANDED, LANDED, D(2021, 1, 1), D(2021, 6, 1), None), ("2024-10", 3, 3, 1, later, later, D(2021, 6, 1), D(2021, 6, 2), 1)])


def test_transaction_summary(spark, tmp_path):
    area = register(spark, tmp_path, [
        {"id_mutation": "a", "valeur_fonciere": "500", "surface_reelle_bati": "10"}, {"id_mutation": "a", "valeur_fonciere": "500.0", "surface_reelle_bati": " 10"},
        {"id_mutation": "a", "valeur_fonciere": "600", "surface_reelle_bati": "5", "type_local": "Dépendance", "id_parcelle": "P2", "date_mutation": "2020-01-01"},
        {"id_mutation": "b", "valeur_fonciere": "n.c.", "surface_reelle_bati": "NaN", "type_local": None, "id_parcelle": None, "date_mutation": "never"}])
    assert_same_bag(market.transaction_summary(spark, area), [
        ("a", 2, 2, 1, 15.0, 600.0, 2, D(2020, 1, 1)), ("b", 1, 0, 0, None, None, 0, None)])


def test_rolling_median(spark, tmp_path):
    area = register(spark, tmp_path, [
        {"date_mutation": "2020-01-31", "valeur_fonciere": "10"}, {"date_mutation": "2020-12-01", "valeur_fonciere": "30"},
        {"date_mutation": "2020-12-02", "valeur_fonciere": "20"}, {"date_mutation": "2021-01-01", "valeur_fonciere": "40"},
        {"date_mutation": None, "valeur_fonciere": "99"}, {"date_mutation": "2021-01-01", "surface_reelle_bati": "0"}])
    assert_same_bag(prices.rolling_12m_median_price_m2_by_district(spark, area), [
        (1, D(2020, 1, 1), 1, 10.0), (1, D(2020, 12, 1), 3, 20.0), (1, D(2021, 1, 1), 3, 30.0)])


def test_top_sales_keep_ties_at_the_cut(spark, tmp_path):
    values = [100, 99, 98, 97, 96, 95, 94, 93, 92, 91, 91, 90]
    lines = [{"valeur_fonciere": str(v), "nombre_pieces_principales": str(i)} for i, v in enumerate(values)]
    area = register(spark, tmp_path, [*lines, {"surface_reelle_bati": "0"}])
    want = [(1, min(i, 9) + 1, float(v), 2021, "Appartement", i) for i, v in enumerate(values[:11])]
    assert_same_bag(prices.top_price_m2_sales_per_district(spark, area), want)


def test_silver_change_of_the_latest_release(spark, tmp_path):
    new = {"_source_file": "dvf/2024-10/75.csv.gz"}
    area = register(spark, tmp_path, [{}, {"valeur_fonciere": "2000"}, new, new | {"valeur_fonciere": "3000"}, new | {"code_commune": "75102"},
                                      {"code_commune": "75103"}])
    assert_same_bag(releases.silver_refresh_diff(spark, area), [(1, 2021, 2, 3, 1, 0), (2, 2021, 0, 1, 1, 0)])


def test_rollup_of_no_sales_has_its_total(spark, tmp_path):
    area = register(spark, tmp_path, [{"nature_mutation": "Echange"}])
    assert_same_bag(prices.price_m2_rollup_district_year(spark, area), [(2, None, None, 0, 0, None)])


def test_parcels_count_as_exact_text(spark, tmp_path):
    area = register(spark, tmp_path, [{"id_parcelle": p} for p in ("NA", "A", "A", None)])
    assert_same_bag(market.approx_distinct_parcels_by_district(spark, area), [(1, 2021, 2)])


def test_copies_with_negative_zero_are_one_row(spark, tmp_path):
    area = register(spark, tmp_path, [{"nombre_pieces_principales": "0"}, {"nombre_pieces_principales": "-0"}])
    rows = with_copy_keys(spark.read.parquet(f"{area}/mutations.parquet"), ["nombre_pieces_principales"])
    assert [math.copysign(1, r["__num_nombre_pieces_principales"]) for r in rows.collect()] == [1, 1]
    assert transactions.clean_transactions_rows_query(spark, area).count() == 1


def chain(n: int, gap: int = 1) -> pd.DataFrame:
    years = np.arange(2000, 2000 + n * gap, gap)
    return pd.DataFrame({"Arrondissement": 1, "y0": years[:-1], "y1": years[1:], "n": 2, "s": 2 * np.log(1.05)})


def test_index_of_a_long_chain_is_exact():
    assert models.solve_index(chain(31))["price_index"].to_numpy() == pytest.approx(100 * 1.05 ** np.arange(31))


def test_index_is_null_for_years_without_a_link():
    stats = pd.concat([chain(3), chain(2).assign(y0=2010, y1=2011)])
    got = models.solve_index(stats)["price_index"]
    assert got[:3].to_numpy() == pytest.approx([100, 105, 110.25]) and got[3:].isna().all()


def test_price_index_from_a_register(spark, tmp_path):
    lines = [{"id_parcelle": "75101000AB0001", "date_mutation": f"{2019 + i}-01-01", "valeur_fonciere": str(100 * 2 ** i)} for i in range(3)]
    area = register(spark, tmp_path, lines)
    got = sorted(tuple(r) for r in models.repeat_sales_price_index(spark, area).collect())
    assert [(r[0], r[1], round(r[2], 6), r[3]) for r in got] == [(1, 2019, 100.0, 1), (1, 2020, 200.0, 2), (1, 2021, 400.0, 1)]


def test_price_model_learns_the_districts(spark, tmp_path):
    area = register(spark, tmp_path, [{"code_commune": f"7510{1 + i % 2}", "valeur_fonciere": str((100, 900)[i % 2] + i)} for i in range(40)])
    got = models.price_m2_model(spark, area).groupBy("Arrondissement").agg(F.count("*").alias("n"), F.avg("predicted_prix_m2").alias("p")).collect()
    price = {r.Arrondissement: r.p for r in got}
    assert sum(r.n for r in got) == 40 and 90 < price[1] < 160 and 800 < price[2] < 1000


def test_housing_export_is_read_as_it_is(spark, tmp_path):
    rows = [(1, " NaN ", "é;\"x\"\n"), (1, None, "")]
    spark.createDataFrame(rows, "identifiant_livraison BIGINT, arrondissement STRING, commentaires STRING").write.parquet(f"{tmp_path}/logements_finances.parquet")
    assert_same_bag(housing.read_housing_bronze(spark, str(tmp_path)), rows)


def test_merge_adds_only_what_was_landed_since(spark, tmp_path):
    table = str(tmp_path / "merged")
    lines = [{}, {"valeur_fonciere": "2000"}, {"_source_file": "loose.csv.gz", "valeur_fonciere": "3000"}]
    area = register(spark, tmp_path / "a", lines)
    assert sorted(r.prix_m2 for r in silver.merge_releases(spark, area, table).collect()) == [1000, 2000, 3000]
    versions = len(list((tmp_path / "merged" / "_versions").iterdir()))
    assert silver.merge_releases(spark, area, table).count() == 3
    assert len(list((tmp_path / "merged" / "_versions").iterdir())) == versions
    grown = register(spark, tmp_path / "b", [*lines, {"valeur_fonciere": "4000"}])
    assert sorted(r.prix_m2 for r in silver.merge_releases(spark, grown, table).collect()) == [1000, 2000, 3000, 4000]
    assert len(list((tmp_path / "merged" / "_versions").iterdir())) == versions + 1


def test_unreadable_district_writes_nothing(spark, tmp_path):
    area, root = register(spark, tmp_path / "a", [{}, {"code_commune": "751XX"}]), tmp_path / "silver"
    spark.createDataFrame([(1, "3", "8")], "identifiant_livraison BIGINT, arrondissement STRING, nombre_total_logements_finances STRING") \
        .write.parquet(f"{area}/logements_finances.parquet")
    report = {r.dataset: r.status for r in silver.refresh_silver_tables(spark, area, str(root)).collect()}
    assert report == {"transactions": "failed", "social_housing": "ok"}
    assert not (root / "transactions").exists()
    with pytest.raises(RuntimeError, match="751XX"):
        silver.restart_silver_refresh(spark, area)


def test_csv_files_are_read_by_their_own_header(spark, tmp_path):
    for name, body in {"a": "x,y\n1,2\n", "b": "y,x\n4,3\n", "c c": "z,x,y\n9,5,6\n"}.items():
        (tmp_path / f"{name}.csv.gz").write_bytes(gzip.compress(body.encode()))
    assert_same_bag(read_csv_text(spark, str(tmp_path), columns=["x", "y"]), [("1", "2"), ("3", "4"), ("5", "6")])
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        read_csv_text(spark, str(tmp_path), columns=["x", "z"])


def test_permits_and_rents(spark, tmp_path):
    area = register(spark, tmp_path, [{"valeur_fonciere": "6000"}, {"code_departement": "13", "valeur_fonciere": "100"},
                                      *[{"code_departement": "13", "valeur_fonciere": v, "nombre_pieces_principales": v[0]} for v in ("101", "500", "506", "20", "19")]])
    permit = [(1, "Autorisé", "2020-05-01", "75101", "4", "1"), (1, "Autorisé", "2020-05-01", "75101", "4", "1"), (2, " ANNULÉ ", "2020-05-01", "75101", "9", "0"),
              (3, None, "bad", "75101", "n.c.", None), (4, "Commencé", "2020-01-01", "75056", "7", "0")]
    spark.createDataFrame(permit, "identifiant_permis BIGINT, etat STRING, date_autorisation STRING, code_commune STRING, nombre_logements_crees STRING, "
                                  "nombre_logements_demolis STRING").write.parquet(f"{area}/permis_construire.parquet")
    financed = [(1, "1", "8", "2020"), (2, "2", "5", None)]
    spark.createDataFrame(financed, "identifiant_livraison BIGINT, arrondissement STRING, nombre_total_logements_finances STRING, "
                                    "annee_financement_agrement STRING").write.parquet(f"{area}/logements_finances.parquet")
    assert_same_bag(building.new_build_vs_social_housing_by_district(spark, area), [
        (1, 2020, 1, 4, 8, 2.0), (1, None, 1, None, None, None), (2, None, 0, None, 5, None)])
    census = spark.createDataFrame([("75101", "Paris 1er", 1000.0), ("13001", "Aix", 0.0)], "CODGEO STRING, LIBGEO STRING, P21_LOG DOUBLE")
    census.withColumns({c: F.lit(None).cast("double") for c in market.CENSUS_COUNTS if c != "P21_LOG"}).write.parquet(f"{area}/recensement_logement.parquet")
    assert_same_bag(building.construction_rate_by_commune(spark, area), [("75101", "Paris 1er", 2, 4, 1, 3.0), ("13001", "Aix", 0, 0, 0, None)])
    rents = [("2021", "1", "20"), ("2021", "1.0", "30"), ("2021", "1", "20"), ("2021", "12e", "50"), ("2021", "2", "25,4"), ("2022", "1", "10")]
    spark.createDataFrame(rents, "annee STRING, arrondissement STRING, loyer_reference STRING").write.parquet(f"{area}/loyers_reference.parquet")
    assert_same_bag(building.gross_rental_yield_by_district(spark, area), [(1, 2021, 2, 20.0, 6000.0, 0.04), (1, 2022, 1, 10.0, None, None)])
    listed = building.implausible_sale_prices(spark, area).collect()
    assert sorted((r.prix_m2, r.usual_prix_m2) for r in listed) == [(19.0, 100.0), (506.0, 100.0)]
    assert not any(math.isinf(r.prix_m2) for r in listed)
