"""Streaming jobs: files arriving in several batches and a restart give the batch result, once."""

from __future__ import annotations

import pytest

from cadastra.plans import audit, housing, prices, transactions
from cadastra.streaming import activity, jobs
from tests.support import assert_matches_sql, duck

PARTS = 4


@pytest.fixture()
def arriving_area(spark, small, tmp_path):
    """A bronze area whose tables land as several files, the later ones arriving after a first run."""
    area = tmp_path / "area"
    pending = {}
    for table in ("mutations", "logements_finances", "permis_construire"):
        df = spark.read.parquet(f"{small}/{table}.parquet")
        parts = df.randomSplit([1.0] * PARTS, seed=7)
        pending[table] = parts
    def land(first: int, last: int) -> None:
        for table, parts in pending.items():
            for i in range(first, last):
                parts[i].coalesce(1).write.mode("append").parquet(str(area / f"{table}.parquet"))
    land(0, 2)
    return str(area), land


@pytest.mark.parametrize("job, sql", [
    (jobs.stream_clean_transactions, transactions.CLEAN_TRANSACTIONS_SQL),
    (jobs.stream_clean_social_housing, housing.CLEAN_SOCIAL_HOUSING_SQL),
    (jobs.stream_dedupe_transactions, transactions.DEDUPE_TRANSACTIONS_SQL),
    (jobs.stream_cleaning_audit, audit.CLEANING_AUDIT_SQL),
    (jobs.stream_price_m2_by_district_year, prices.PRICE_M2_BY_DISTRICT_YEAR_SQL),
    (jobs.stream_ingest_bronze_files, jobs.STREAM_INGEST_BRONZE_FILES_SQL),
    (jobs.stream_rows_per_ingest_hour, jobs.STREAM_ROWS_PER_INGEST_HOUR_SQL),
    (activity.stream_quick_resales, activity.QUICK_RESALES_SQL),
    (activity.stream_sales_and_permits_by_commune, activity.SALES_AND_PERMITS_BY_COMMUNE_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_stream_in_batches_with_restart(spark, arriving_area, job, sql):
    area, land = arriving_area
    job(spark, area, max_files_per_trigger=1)
    land(2, PARTS)
    job(spark, area, max_files_per_trigger=1)
    result = job(spark, area, max_files_per_trigger=1)
    assert_matches_sql(result, duck(area), sql)


@pytest.mark.parametrize("job, sql", [
    (jobs.stream_clean_social_housing, housing.CLEAN_SOCIAL_HOUSING_SQL),
    (jobs.stream_dedupe_transactions, transactions.DEDUPE_TRANSACTIONS_SQL),
    (jobs.stream_ingest_bronze_files, jobs.STREAM_INGEST_BRONZE_FILES_SQL),
    (jobs.stream_rows_per_ingest_hour, jobs.STREAM_ROWS_PER_INGEST_HOUR_SQL),
    (activity.stream_quick_resales, activity.QUICK_RESALES_SQL),
    (activity.stream_sales_and_permits_by_commune, activity.SALES_AND_PERMITS_BY_COMMUNE_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_stream_on_dirty_tables(spark, data_dir, job, sql):
    area = f"{data_dir}/odd"
    assert_matches_sql(job(spark, area), duck(area), sql)
