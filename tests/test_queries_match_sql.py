"""Tests that every query expressible in SQL matches its DuckDB reference query."""

import pytest

from flightlens.analytics import duckdb_sql as analytics_sql
from flightlens.analytics import queries as analytics
from flightlens.operators import duckdb_sql as operators_sql
from flightlens.operators import queries as operators
from flightlens.plans import duckdb_sql as plans_sql
from flightlens.plans import queries as plans
from flightlens.quality import duckdb_sql as quality_sql
from flightlens.quality import queries as quality
from flightlens.sources import duckdb_sql as sources_sql
from flightlens.sources import queries as sources
from flightlens.streaming import duckdb_sql as streaming_sql
from flightlens.streaming import queries as streaming
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    sources.file_manifest: sources_sql.CSV_MANIFEST,
    operators.clean_flights: operators_sql.CLEAN_FLIGHTS,
    operators.clean_flights_raw_dedup: operators_sql.CONSERVATIVELY_CLEANED_FLIGHTS,
    operators.dedup_raw_rows: operators_sql.RECORD_COPIES,
    operators.dedup_fact_rows: operators_sql.DISTINCT_RECORDS,
    operators.drop_incomplete_rows: operators_sql.COMPLETE_FLIGHTS,
    operators.filter_any_not_null: operators_sql.REPORTED_FLIGHTS,
    operators.null_if_cancelled: operators_sql.MASKED_FLIGHTS,
    operators.project_fact_columns: operators_sql.FACT_TEXT,
    operators.project_exploration_columns: operators_sql.EXPLORATION_TEXT,
    operators.lenient_int_cast: operators_sql.RECORD_INTEGERS,
    operators.flag_to_boolean: operators_sql.RECORD_FLAGS,
    operators.parse_compact_date: operators_sql.RECORD_DATES,
    operators.hhmm_to_hour: operators_sql.DEPARTURE_HOURS,
    operators.preview_rows: operators_sql.FIRST_RECORDS,
    quality.csv_scan_infer: quality_sql.INFERRED_TYPES,
    quality.header_drift_report: quality_sql.HEADER_LAYOUTS,
    quality.ragged_record_report: quality_sql.RAGGED_RECORDS,
    quality.load_reconciliation: quality_sql.RECORD_RECONCILIATION,
    quality.overlapping_deliveries: quality_sql.FILE_OVERLAPS,
    quality.cast_loss_audit: quality_sql.CAST_LOSSES,
    quality.correction_audit: quality_sql.CORRECTED_COLUMNS,
    quality.cause_attribution_audit: quality_sql.CAUSE_ATTRIBUTION,
    quality.late_delivery_report: quality_sql.ARRIVAL_PROGRESS,
    quality.profile_fact_columns: quality_sql.COLUMN_PROFILES,
    quality.coverage_gaps: quality_sql.MISSING_DAYS,
    quality.check_primary_key: quality_sql.PRIMARY_KEY_VIOLATIONS,
    quality.check_foreign_key: quality_sql.FOREIGN_KEY_VIOLATIONS,
    plans.load_area_codes: operators_sql.CURRENT_AREAS,
    plans.load_airports: operators_sql.CURRENT_AIRPORTS,
    plans.load_carriers: operators_sql.DISTINCT_CARRIERS,
    plans.load_dimension: plans_sql.DIMENSION_SIZES,
    plans.load_carrier_traffic: operators_sql.TYPED_TRAFFIC,
    plans.save_table_if_absent: plans_sql.EXPLORATION_TABLE,
    plans.repair_missing_flight_values: plans_sql.REPAIRED_FLIGHTS,
    plans.upsert_flight_corrections: plans_sql.CURRENT_FLIGHTS,
    plans.refresh_delay_summary: plans_sql.DELAY_SUMMARY,
    plans.csv_chunked_sink: plans_sql.DELIVERED_FLIGHTS,
    analytics.delay_report: analytics_sql.CHART_SERIES,
    analytics.avg_delay_by_distance: analytics_sql.NUMBERED_DELAY_BY_DISTANCE,
    analytics.sort_by_distance: analytics_sql.DELAY_BY_DISTANCE,
    analytics.avg_delay_by_dep_hour: analytics_sql.DELAY_BY_DEPARTURE_HOUR,
    analytics.avg_delay_by_airport: analytics_sql.DELAY_BY_AIRPORT,
    analytics.delay_cause_share: analytics_sql.CAUSE_SHARES,
    analytics.delay_cause_trend: analytics_sql.MONTHLY_TREND,
    analytics.worst_routes: analytics_sql.TOP_ROUTES_BY_DELAY,
    analytics.delay_distance_fit: analytics_sql.DISTANCE_REGRESSION,
    analytics.delay_percentiles: analytics_sql.CARRIER_PERCENTILES,
    analytics.carrier_scorecard: analytics_sql.YEARLY_CARRIER_RANKING,
    analytics.punctuality_by_schedule: analytics_sql.PUNCTUALITY_BY_SCHEDULE,
    analytics.codeshare_punctuality: analytics_sql.PUNCTUALITY_BY_NETWORK,
    analytics.flight_timestamps: analytics_sql.DEPARTURE_TIMES,
    analytics.delay_by_geography: analytics_sql.GEOGRAPHIC_TOTALS,
    analytics.rolling_airport_delay: analytics_sql.ROLLING_DELAY,
    analytics.disruption_episodes: analytics_sql.DISRUPTION_STREAKS,
    analytics.congestion_delay_profile: analytics_sql.CONGESTION_PROFILE,
    analytics.taxi_times_by_airport: analytics_sql.TAXI_TIMES,
    analytics.late_aircraft_chains: analytics_sql.DELAY_PROPAGATION_CHAINS,
    analytics.turnaround_buffers: analytics_sql.TURNAROUND_RISK,
    analytics.schedule_padding: analytics_sql.PADDING_BY_ROUTE,
    analytics.passenger_delay_minutes: analytics_sql.PASSENGER_MINUTES,
    analytics.traffic_coverage: analytics_sql.ROUTE_COVERAGE,
    analytics.carrier_network_components: analytics_sql.DAILY_AIRPORT_COMPONENTS,
    analytics.frequent_delayed_routes: analytics_sql.FREQUENTLY_DELAYED_ROUTES,
    streaming.stream_delay_report: streaming_sql.DELIVERED_CHART_SERIES,
    streaming.stream_airport_delay_windows: streaming_sql.AIRPORT_WINDOWS,
    streaming.stream_key_quarantine: streaming_sql.UNKNOWN_KEYS,
}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))
