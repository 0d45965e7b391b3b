"""Every job whose result plain SQL can state, compared with that SQL as multisets.

Runs on the smallest generated area and on the deliberately dirty copy of
the tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from cadastra.plans import addresses, audit, building, housing, market, places, prices, releases, silver, transactions
from tests.support import assert_matches_sql, duck

JOBS = [
    (transactions.read_transactions_bronze, transactions.READ_TRANSACTIONS_BRONZE_SQL),
    (transactions.normalize_transaction_nulls, transactions.NORMALIZED_TRANSACTIONS_SQL),
    (transactions.dedupe_transactions, transactions.DEDUPE_TRANSACTIONS_SQL),
    (transactions.paris_single_lot_scope, transactions.PARIS_SINGLE_LOT_SCOPE_SQL),
    (transactions.typed_transactions, transactions.TYPED_TRANSACTIONS_SQL),
    (housing.dedupe_housing, housing.DEDUPE_HOUSING_SQL),
    (housing.social_housing_by_district, housing.SOCIAL_HOUSING_BY_DISTRICT_SQL),
    (housing.social_housing_by_district_year, housing.SOCIAL_HOUSING_BY_DISTRICT_YEAR_SQL),
    (housing.social_housing_by_landlord, housing.SOCIAL_HOUSING_BY_LANDLORD_SQL),
    (housing.social_housing_financing_mix_by_district, housing.SOCIAL_HOUSING_FINANCING_MIX_BY_DISTRICT_SQL),
    (silver.clean_social_housing, housing.CLEAN_SOCIAL_HOUSING_SQL),
    (silver.clean_transactions_national, transactions.NATIONAL_TRANSACTIONS_SQL),
    (audit.null_profile, audit.NULL_PROFILE_SQL),
    (audit.cleaning_audit, audit.CLEANING_AUDIT_SQL),
    (audit.duplicate_stats, audit.DUPLICATE_STATS_SQL),
    (audit.invalid_district_codes, audit.INVALID_DISTRICT_CODES_SQL),
    (market.load_census_housing, market.LOAD_CENSUS_HOUSING_SQL),
    (market.census_dwellings_by_district, market.CENSUS_DWELLINGS_BY_DISTRICT_SQL),
    (market.sales_per_thousand_dwellings, market.SALES_PER_THOUSAND_DWELLINGS_SQL),
    (market.price_m2_by_commune_year, market.PRICE_M2_BY_COMMUNE_YEAR_SQL),
    (market.transaction_summary, market.TRANSACTION_SUMMARY_SQL),
    (market.repeat_sales_pairs, market.REPEAT_SALES_PAIRS_SQL),
    (prices.price_m2_by_department_year, prices.PRICE_M2_BY_DEPARTMENT_YEAR_SQL),
    (prices.sales_by_premises_type_and_department, prices.SALES_BY_PREMISES_TYPE_AND_DEPARTMENT_SQL),
    (releases.bronze_file_inventory, releases.BRONZE_FILE_INVENTORY_SQL),
    (releases.landing_by_release, releases.LANDING_BY_RELEASE_SQL),
    (releases.cross_release_repeats, releases.CROSS_RELEASE_REPEATS_SQL),
    (silver.transactions_rejects, audit.TRANSACTIONS_REJECTS_SQL),
    (silver.housing_rejects, housing.HOUSING_REJECTS_SQL),
    (places.price_m2_by_distance_to_social_housing, places.PRICE_M2_BY_DISTANCE_TO_SOCIAL_HOUSING_SQL),
    (places.busy_sale_areas, places.BUSY_SALE_AREAS_SQL),
    (building.dwellings_authorised_before_sale, building.DWELLINGS_AUTHORISED_BEFORE_SALE_SQL),
    (addresses.match_programmes_to_sales, addresses.MATCH_PROGRAMMES_TO_SALES_SQL),
]

# Jobs built on the Paris silver rows: they fail as a whole when a kept row
# has an unreadable commune code, which the dirty tables contain.
PARIS_SILVER_JOBS = [
    (silver.clean_transactions, transactions.CLEAN_TRANSACTIONS_SQL),
    (transactions.clean_transactions_detail, transactions.CLEAN_TRANSACTIONS_DETAIL_SQL),
    (silver.write_silver_csv, transactions.CLEAN_TRANSACTIONS_SQL),
    (silver.restart_silver_refresh, transactions.CLEAN_TRANSACTIONS_SQL),
    (silver.merge_release_into_silver, transactions.CLEAN_TRANSACTIONS_SQL),
    (market.social_housing_vs_price_by_district, market.SOCIAL_HOUSING_VS_PRICE_BY_DISTRICT_SQL),
    (market.district_housing_profile, market.DISTRICT_HOUSING_PROFILE_SQL),
    (prices.price_m2_by_district_year, prices.PRICE_M2_BY_DISTRICT_YEAR_SQL),
    (prices.median_price_m2_by_district_year, prices.MEDIAN_PRICE_M2_BY_DISTRICT_YEAR_SQL),
    (prices.price_m2_deciles_by_district, prices.PRICE_M2_DECILES_BY_DISTRICT_SQL),
    (prices.price_m2_by_district_type_rooms, prices.PRICE_M2_BY_DISTRICT_TYPE_ROOMS_SQL),
    (prices.price_m2_yoy_by_district, prices.PRICE_M2_YOY_BY_DISTRICT_SQL),
    (prices.district_price_rank_by_year, prices.DISTRICT_PRICE_RANK_BY_YEAR_SQL),
    (prices.price_trend_by_district, prices.PRICE_TREND_BY_DISTRICT_SQL),
    (prices.top_price_m2_sales_per_district, prices.TOP_PRICE_M2_SALES_PER_DISTRICT_SQL),
    (prices.sale_price_percentile_in_district, prices.SALE_PRICE_PERCENTILE_IN_DISTRICT_SQL),
    (prices.sales_count_by_district_month, prices.SALES_COUNT_BY_DISTRICT_MONTH_SQL),
    (prices.rolling_12m_median_price_m2_by_district, prices.ROLLING_12M_MEDIAN_PRICE_M2_BY_DISTRICT_SQL),
    (prices.price_m2_rollup_district_year, prices.PRICE_M2_ROLLUP_DISTRICT_YEAR_SQL),
    (prices.type_local_mix_by_district, prices.TYPE_LOCAL_MIX_BY_DISTRICT_SQL),
    (prices.price_m2_histogram, prices.PRICE_M2_HISTOGRAM_SQL),
    (prices.price_m2_by_district_quarter, prices.PRICE_M2_BY_DISTRICT_QUARTER_SQL),
    (releases.silver_refresh_diff, releases.SILVER_REFRESH_DIFF_SQL),
    (silver.refresh_silver, silver.REFRESH_SILVER_SQL),
    (silver.silver_readiness, silver.SILVER_READINESS_SQL),
]


def _id(job):
    return job[0].__name__


@pytest.mark.parametrize("job", JOBS + PARIS_SILVER_JOBS, ids=_id)
def test_small_area_matches_sql(spark, small, job):
    fn, sql = job
    assert_matches_sql(fn(spark, small), duck(small), sql)


@pytest.mark.parametrize("job", JOBS, ids=_id)
def test_dirty_tables_match_sql(spark, data_dir, job):
    area = os.path.join(data_dir, "odd")
    fn, sql = job
    assert_matches_sql(fn(spark, area), duck(area), sql)


def test_dirty_tables_fail_the_paris_silver_jobs(spark, data_dir):
    area = os.path.join(data_dir, "odd")
    fatal = audit.invalid_district_codes(spark, area).where("n_fatal > 0").count()
    assert fatal > 0
    with pytest.raises(Exception, match="two-digit district suffix"):
        silver.clean_transactions(spark, area)
    with pytest.raises(Exception, match="two-digit district suffix"):
        prices.median_price_m2_by_district_year(spark, area).collect()
