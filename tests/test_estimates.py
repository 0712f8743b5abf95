"""Test that sketches and samples stay within their documented error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flightlens.analytics import estimates, queries
from flightlens.analytics.duckdb_sql import FLIGHTS
from flightlens.operators.queries import stratified_flight_sample
from flightlens.operators.sampling import stratified_sample
from tests.support import (
    make_flight,
    make_flights_df,
    collect_sorted_rows,
    run_sql,
    collect_sorted_values,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = f"SELECT delay, originairportid AS o FROM {FLIGHTS} WHERE delay > 0 AND o IS NOT NULL"
    delays = defaultdict(list)
    for delay, origin in collect_sorted_rows(run_sql(sql, data_dir)):
        delays[origin].append(delay)
        delays[None].append(delay)

    estimated = collect_sorted_rows(queries.approx_delay_quantiles(spark, data_dir))
    assert len(estimated) == 3 * len(delays)
    for origin, pct, count, minutes in estimated:
        group = delays[origin]
        min_rank = bisect.bisect_left(group, minutes) + 1
        max_rank = bisect.bisect_right(group, minutes)
        tolerance = count / 500 + 1
        assert count == len(group) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_approx_distinct_flights_is_within_two_percent(spark, data_dir):
    sql = """
        SELECT date_trunc('month', flightdate)::DATE AS month_start, count(*), count(DISTINCT
            (flightdate, operating_airline, originairportid, destairportid, crsdeptime))
        FROM on_time_performance WHERE flightdate IS NOT NULL GROUP BY ROLLUP (month_start)"""
    expected = [
        (m, n, pytest.approx(d, rel=0.02))
        for m, n, d in collect_sorted_rows(run_sql(sql, data_dir))
    ]
    assert (
        collect_sorted_rows(queries.approx_distinct_flights(spark, data_dir))
        == expected
    )


def test_distinct_estimate_ignores_row_order_and_duplicates(spark):
    month_df = make_flights_df(spark, make_flight()).withColumn(
        "crsdeptime", F.expr("explode(sequence(1, 50000))")
    )
    duplicated_df = month_df.union(month_df).repartition(5)
    baseline, with_duplicates = (
        collect_sorted_values(estimates.distinct_flights(df), "distinct_flights")
        for df in (month_df, duplicated_df)
    )
    assert baseline == with_duplicates == [pytest.approx(50_000, rel=0.02)] * 2


def test_distinct_estimate_distinguishes_null_origin_from_null_destination(spark):
    flights = [
        make_flight(originairportid=None, destairportid=1),
        make_flight(destairportid=None),
    ]
    assert collect_sorted_rows(
        estimates.distinct_flights(make_flights_df(spark, *flights * 2))
    )[0] == (None, 4, 2)


def test_stratified_sample_returns_exact_quota_of_unmodified_rows(spark, data_dir):
    raw = run_sql("SELECT * EXCLUDE (delivered_at) FROM flight_extracts", data_dir)
    stratum_sizes = Counter(raw["operating_airline"].to_pylist())
    quotas = {airline: math.ceil(size / 100) for airline, size in stratum_sizes.items()}
    sample = stratified_flight_sample(spark, data_dir).toArrow()

    sampled_rows = collect_sorted_rows(sample.drop_columns("group_rows"))
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        collect_sorted_rows(raw)
    )
    assert Counter(sample["operating_airline"].to_pylist()) == quotas
    assert (
        dict(collect_sorted_rows(sample, "operating_airline", "group_rows"))
        == stratum_sizes
    )


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(200_001).selectExpr("id", "if(id % 3 = 0, NULL, 'a') AS carrier")
    sample = collect_sorted_rows(stratified_sample(df, "carrier", ["id"]), "id")
    assert len(sample) == 667 + 1334
    assert (
        collect_sorted_rows(
            stratified_sample(df.repartition(7), "carrier", ["id"]), "id"
        )
        == sample
    )
    assert (
        collect_sorted_rows(stratified_sample(df, "carrier", ["id"], seed=1), "id")
        != sample
    )
    decile_counts = Counter(n * 10 // 200_001 for (n,) in sample)
    assert all(
        abs(decile_counts[decile] - 200) < 4 * math.sqrt(200) for decile in range(10)
    )
