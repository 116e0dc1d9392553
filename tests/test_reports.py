"""Report jobs against their SQL statements run in DuckDB, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from farebox.ml import history
from farebox.plans import demand, lake, refinement, reports, tip_model, warehouse
from tests.conftest import duck, normalise

CASES = [
    (reports.count_rows, reports.COUNT_ROWS_SQL),
    (reports.dropoff_day_zone_report, reports.DROPOFF_DAY_ZONE_REPORT_SQL),
    (reports.trips_with_zone_names, reports.TRIPS_WITH_ZONE_NAMES_SQL),
    (reports.trips_with_zone_names_comma_join, reports.TRIPS_WITH_ZONE_NAMES_SQL),
    (reports.orphan_dropoff_zones, reports.ORPHAN_DROPOFF_ZONES_SQL),
    (reports.dropoff_day_columns, reports.DROPOFF_DAY_COLUMNS_SQL),
    (reports.daily_dropoff_summary, reports.DAILY_DROPOFF_SUMMARY_SQL),
    (reports.daily_dropoff_zone_summary, reports.DAILY_DROPOFF_ZONE_SUMMARY_SQL),
    (reports.preview_earliest_trips, reports.PREVIEW_EARLIEST_TRIPS_SQL),
    (reports.route_trips_by_distance, reports.ROUTE_TRIPS_BY_DISTANCE_SQL),
    (reports.rows_outside_file_month, reports.ROWS_OUTSIDE_FILE_MONTH_SQL),
    (reports.audit_zero_values, reports.AUDIT_ZERO_VALUES_SQL),
    (reports.green_dropoff_day_zone_report, reports.GREEN_DROPOFF_DAY_ZONE_REPORT_SQL),
    (reports.pickup_zone_skew, reports.PICKUP_ZONE_SKEW_SQL),
    (warehouse.count_zone_trips_in_range, warehouse.COUNT_ZONE_TRIPS_IN_RANGE_SQL),
    (warehouse.distinct_vendors_in_range, warehouse.DISTINCT_VENDORS_IN_RANGE_SQL),
    (warehouse.rows_per_partition, warehouse.ROWS_PER_PARTITION_SQL),
    (warehouse.rows_per_month_partition, warehouse.ROWS_PER_MONTH_PARTITION_SQL),
    (lake.expand_backfill_requests, lake.EXPAND_BACKFILL_REQUESTS_SQL),
    (lake.find_stale_sources, lake.FIND_STALE_SOURCES_SQL),
    (lake.latest_fetch_status, lake.LATEST_FETCH_STATUS_SQL),
    (refinement.refine_trips_bronze_to_gold, refinement.REFINE_TRIPS_BRONZE_TO_GOLD_SQL),
    (refinement.apply_month_to_day_table, refinement.APPLY_MONTH_TO_DAY_TABLE_SQL),
    (refinement.route_travel_times, refinement.ROUTE_TRAVEL_TIMES_SQL),
    (demand.forecast_zone_demand, demand.FORECAST_ZONE_DEMAND_SQL),
    (demand.peak_trips_under_way, demand.PEAK_TRIPS_UNDER_WAY_SQL),
    (history.build_zone_history_features, history.BUILD_ZONE_HISTORY_FEATURES_SQL),
    (tip_model.split_training_rows, tip_model.SPLIT_TRAINING_ROWS_SQL),
    (tip_model.build_tip_feature_table, tip_model.BUILD_TIP_FEATURE_TABLE_SQL),
    (tip_model.describe_model_features, tip_model.DESCRIBE_MODEL_FEATURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = normalise(job(spark, folder).collect())
    expected = normalise(duck(folder).execute(sql).fetchall())
    assert got == expected


def test_profile_lists_columns_in_order(spark, small):
    rows = reports.profile_columns(spark, small).collect()
    assert [r["column"] for r in rows][:3] == ["trip_id", "VendorID", "tpep_pickup_datetime"]
    assert {r["spark_type"] for r in rows} == {"long", "timestamp", "double", "string"}
    expected = duck(small).execute("SELECT count(*) FROM yellow_trips WHERE passenger_count IS DISTINCT FROM 0").fetchone()[0]
    assert {r["rows"] for r in rows} == {expected}
