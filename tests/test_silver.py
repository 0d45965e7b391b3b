"""Publishing silver: complete-or-nothing versions, guarded refresh, restart, round trip, merges."""

from __future__ import annotations

import math
import shutil
import threading
import time

import pytest
from pyspark.sql import functions as F

from cadastra.plans import housing, silver, transactions
from cadastra.sources.tables import read_latest, read_version, write_table
from tests.support import assert_same_bag, bag, duck


def copy_area(small, dest, tables=("mutations", "logements_finances", "recensement_logement", "source_manifest")):
    dest.mkdir(parents=True, exist_ok=True)
    for t in tables:
        shutil.copy(f"{small}/{t}.parquet", dest / f"{t}.parquet")
    return str(dest)


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    # Invented rows: infinities, nulls, spaces, quotes, separators and line breaks in text.
    rows = [(1, 2021, math.inf, " Appartement ", 2), (2, None, -math.inf, 'say "hi", then', None),
            (3, 2022, None, "two\nlines", 0), (4, 2023, 0.1 + 0.2, None, 5), (5, 2024, 1e-300, "", 1)]
    df = spark.createDataFrame(rows, transactions.SILVER_SCHEMA)
    version, n = write_table(df, str(tmp_path / "t"))
    assert n == len(rows)
    assert_same_bag(read_version(spark, str(tmp_path / "t"), version, transactions.SILVER_SCHEMA), rows)
    header = next((tmp_path / "t" / "_versions" / f"v={version}").glob("part-*.csv")).read_text().splitlines()[0]
    assert header == ",".join(transactions.SILVER_COLUMNS)


def test_empty_table_is_a_header(spark, tmp_path):
    df = spark.createDataFrame([], transactions.SILVER_SCHEMA)
    version, n = write_table(df, str(tmp_path / "t"))
    assert n == 0
    files = list((tmp_path / "t" / "_versions" / f"v={version}").glob("part-*.csv"))
    assert files and {f.read_text() for f in files} == {",".join(transactions.SILVER_COLUMNS) + "\n"}
    assert read_version(spark, str(tmp_path / "t"), version, transactions.SILVER_SCHEMA).count() == 0


def test_failed_load_leaves_previous_silver(spark, small, tmp_path):
    root = str(tmp_path / "silver")
    good = copy_area(small, tmp_path / "good")
    report = {r.dataset: r for r in silver.refresh_silver_tables(spark, good, root).collect()}
    assert report["transactions"].status == "ok" and report["social_housing"].status == "ok"
    before = bag(read_latest(spark, f"{root}/transactions", transactions.SILVER_SCHEMA).collect())
    broken = copy_area(small, tmp_path / "broken", tables=("logements_finances",))
    report = {r.dataset: r for r in silver.refresh_silver_tables(spark, broken, root).collect()}
    assert report["transactions"].status == "load_failed" and report["transactions"].n_rows is None
    assert report["social_housing"].status == "ok"
    assert bag(read_latest(spark, f"{root}/transactions", transactions.SILVER_SCHEMA).collect()) == before


def test_unreadable_district_fails_only_that_dataset(spark, small, tmp_path):
    root = str(tmp_path / "silver")
    area = copy_area(small, tmp_path / "area")
    silver.refresh_silver_tables(spark, area, root)
    before = bag(read_latest(spark, f"{root}/transactions", transactions.SILVER_SCHEMA).collect())
    bad = spark.read.parquet(f"{small}/mutations.parquet").where("code_departement = '75'").limit(1) \
        .withColumn("nature_mutation", F.lit("Vente")).withColumn("nombre_lots", F.lit("1")) \
        .withColumn("valeur_fonciere", F.lit("100")).withColumn("surface_reelle_bati", F.lit("10")) \
        .withColumn("code_commune", F.lit("751XX"))
    dirty = tmp_path / "dirty"
    copy_area(small, dirty, tables=("logements_finances",))
    spark.read.parquet(f"{small}/mutations.parquet").unionByName(bad).write.parquet(str(dirty / "mutations.parquet"))
    report = {r.dataset: r for r in silver.refresh_silver_tables(spark, str(dirty), root).collect()}
    assert report["transactions"].status == "failed" and "751XX" in report["transactions"].error
    assert report["social_housing"].status == "ok"
    assert bag(read_latest(spark, f"{root}/transactions", transactions.SILVER_SCHEMA).collect()) == before
    written = [v for v in (tmp_path / "silver" / "transactions" / "_versions").iterdir() if list(v.rglob("part-*"))]
    assert len(written) == 1  # the failed version holds no data file


def test_restart_after_stop_gives_uninterrupted_result(spark, small, tmp_path):
    root = str(tmp_path / "silver")
    area = copy_area(small, tmp_path / "area")
    group, stopped = "refresh-to-stop", []

    def run():
        spark.sparkContext.setJobGroup(group, "refresh stopped midway", interruptOnCancel=True)
        try:
            stopped.extend(r.error for r in silver.refresh_silver_tables(spark, area, root).collect() if r.status != "ok")
        except Exception as error:
            stopped.append(str(error))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    worker = threading.Thread(target=run)
    worker.start()
    deadline = time.time() + 60
    while time.time() < deadline and not spark.sparkContext.statusTracker().getJobIdsForGroup(group):
        time.sleep(0.05)
    while worker.is_alive():  # a job may end just before it is cancelled; then the next one is
        spark.sparkContext.cancelJobGroup(group)
        worker.join(0.05)
    assert stopped and "cancelled" in " ".join(stopped).lower()
    silver.refresh_silver_tables(spark, area, root)
    con = duck(area)
    assert_same_bag(read_latest(spark, f"{root}/transactions", transactions.SILVER_SCHEMA),
                    con.sql(transactions.CLEAN_TRANSACTIONS_SQL).fetchall())
    assert_same_bag(read_latest(spark, f"{root}/social_housing", housing.SILVER_SCHEMA),
                    con.sql(housing.CLEAN_SOCIAL_HOUSING_SQL).fetchall())


def test_merging_releases_equals_full_clean_and_is_idempotent(spark, small, tmp_path):
    table = str(tmp_path / "merged")
    full = duck(small).sql(transactions.CLEAN_TRANSACTIONS_SQL).fetchall()
    assert_same_bag(silver.merge_releases(spark, small, table), full)
    bronze = spark.read.parquet(f"{small}/mutations.parquet")
    assert silver.merge_release(spark, bronze, "2024-10", table) == 0
    assert_same_bag(silver.merge_releases(spark, small, table), full)


def test_readiness_reports_empty_dataset(spark, small, tmp_path):
    area = tmp_path / "area"
    copy_area(small, area, tables=("logements_finances",))
    spark.read.parquet(f"{small}/mutations.parquet").where("code_departement <> '75'") \
        .write.parquet(str(area / "mutations.parquet"))
    row = silver.readiness(spark, str(area)).first()
    assert row.ready is False and row.transactions_rows == 0 and row.social_housing_rows > 0


@pytest.mark.parametrize("missing", ["mutations", "logements_finances"])
def test_readiness_null_for_failed_dataset(spark, small, tmp_path, missing):
    tables = tuple(t for t in ("mutations", "logements_finances") if t != missing)
    row = silver.readiness(spark, copy_area(small, tmp_path / "area", tables=tables)).first()
    assert row.ready is False
    assert (row.transactions_rows if missing == "mutations" else row.social_housing_rows) is None


def test_scheduled_run_lands_then_refreshes(spark, small, tmp_path):
    area = tmp_path / "area"
    copy_area(small, area, tables=("mutations", "logements_finances"))
    landed = tmp_path / "remote.csv"
    landed.write_text("a;b\n1;2\n", encoding="utf-8")
    spark.createDataFrame(
        [("local", f"file://{landed}", "csv", "remote.csv", True),
         ("off", f"file://{landed}", "csv", "off.csv", False),
         ("escape", f"file://{landed}", "csv", "../x.csv", True)],
        "source_key STRING, url STRING, format STRING, filename STRING, enabled BOOLEAN",
    ).write.parquet(str(area / "source_manifest.parquet"))
    bronze_root = tmp_path / "bronze"
    report = {(r.stage, r.name): r for r in silver.bronze_to_silver_run(spark, str(area), str(bronze_root)).collect()}
    assert set(report) == {("landing", "local"), ("landing", "escape"), ("silver", "transactions"),
                           ("silver", "social_housing")}
    assert report[("landing", "local")].status == "ok" and (bronze_root / "remote.csv").read_text() == "a;b\n1;2\n"
    assert report[("landing", "escape")].status == "write_failed"
    con = duck(str(area))
    assert report[("silver", "transactions")].n == con.sql(
        f"SELECT count(*) FROM ({transactions.CLEAN_TRANSACTIONS_SQL}) t").fetchall()[0][0]
    assert report[("silver", "social_housing")].n == con.sql(
        f"SELECT count(*) FROM ({housing.CLEAN_SOCIAL_HOUSING_SQL}) t").fetchall()[0][0]


def test_command_line_runs_a_job(spark, small, tmp_path, capsys):
    from cadastra.__main__ import find_job, main
    assert find_job("median_price_m2_by_district_year").__name__ == "median_price_m2_by_district_year"
    out = tmp_path / "out"
    assert main(["run", "price_m2_by_district_year", "--bronze", small, "--out", str(out)]) == 0
    con = duck(small)
    from cadastra.plans import prices
    assert_same_bag(spark.read.parquet(str(out)), con.sql(prices.PRICE_M2_BY_DISTRICT_YEAR_SQL).fetchall())


def test_lines_of_a_landed_file_are_spread_before_copies_collapse(spark, small, tmp_path, monkeypatch):
    plans, real = {}, silver.write_table
    keep = lambda table, path, fmt: (plans.update({path.rsplit("/", 1)[1]: table._jdf.queryExecution().optimizedPlan().toString()}), real(table, path, fmt))[1]
    monkeypatch.setattr(silver, "write_table", keep)
    spark.read.parquet(f"{small}/mutations.parquet").coalesce(1).write.option("header", True).csv(f"{tmp_path}/lines")
    homes = spark.read.parquet(f"{small}/logements_finances.parquet").withColumnsRenamed(
        {"arrondissement": silver.RAW_HOUSING[0], "nombre_total_logements_finances": silver.RAW_HOUSING[1]})
    homes.coalesce(1).write.options(header=True, sep=";", escape='"').csv(f"{tmp_path}/homes")
    files = {"transactions": [f"{tmp_path}/lines"], "social_housing": [f"{tmp_path}/homes"]}
    got = {r.dataset: r.status for r in silver.clean_landed_files(spark, files, f"{tmp_path}/silver").collect()}
    assert (got["transactions"], got["social_housing"]) == ("ok", "ok")
    for dataset in files:  # plans read from the result down to the files
        collapse, spread = plans[dataset].rindex("Aggregate"), plans[dataset].rindex("RepartitionByExpression")
        assert collapse < spread < plans[dataset].rindex("Relation")
