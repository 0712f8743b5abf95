"""Tests that the models beat their baselines on holdout data and recover injected effects."""

import datetime
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.analytics.duckdb_sql import FLIGHTS
from flightlens.models import additive, air_time, delay_risk, forecast, queries
from flightlens.models.airport_types import SHARE_COLUMNS, cluster_by_cause_shares
from flightlens.models.delay_factors import rank_factors
from flightlens.models.delivery_anomalies import flag_suspect_files
from flightlens.models.holdout import QUALITY_REPORT
from flightlens.schemas import CAUSES, SCHEDULED_FLIGHT_KEY
from flightlens.scratch import intermediates
from flightlens.sources.tables import read_extracts, read_flights
from tests.support import (
    assert_same_rows,
    make_flight,
    make_flights_df,
    collect_sorted_rows,
    run_sql,
    collect_sorted_values,
)

CUTOFF = queries.TRAINING_CUTOFF


def read_quality_report(model_dir):
    return {
        row["predictor"]: row
        for row in json.loads((model_dir / QUALITY_REPORT).read_text())
    }


def roc_area(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_delay_risk_beats_both_baselines_and_can_be_reloaded(
    spark, tmp_path, sample_dir
):
    path = tmp_path / "model"
    join_keys = list(SCHEDULED_FLIGHT_KEY)
    scored_df = delay_risk.train_and_score(
        read_flights(spark, sample_dir), CUTOFF, str(path)
    )

    sql = f"SELECT {', '.join(join_keys)}, delay > 0 AS late FROM {FLIGHTS} WHERE flown"
    flights = run_sql(sql, sample_dir).drop_null().to_pandas()
    train = flights[flights.flightdate < CUTOFF]
    test = flights.merge(scored_df.toPandas(), on=join_keys)
    hourly_rate = (test.crsdeptime // 100).map(
        train.groupby(train.crsdeptime // 100).late.mean()
    )
    mse = ((test.risk - test.late) ** 2).mean()
    auc = roc_area(test.risk, test.late)
    assert (
        len(test)
        == len(flights) - len(train)
        == sum(collect_sorted_values(scored_df, "flights"))
    )
    assert mse < ((train.late.mean() - test.late) ** 2).mean()
    assert auc > roc_area(hourly_rate.fillna(0), test.late) + 0.02
    assert read_quality_report(path)["model"]["mean_squared_error"] == pytest.approx(
        mse
    )
    assert read_quality_report(path)["model"]["roc_area"] == pytest.approx(auc)

    loaded_model = delay_risk.DelayRiskModel.load(spark, str(path))
    assert_same_rows(
        loaded_model.score(scored_df.select(join_keys)),
        scored_df.select(*join_keys, "risk"),
    )


def test_air_time_beats_linear_baseline_and_can_be_reloaded(
    spark, tmp_path, sample_dir
):
    path = tmp_path / "model"
    join_keys = ["originairportid", "destairportid", "distance"]
    scored_df = air_time.train_and_score(
        read_flights(spark, sample_dir), CUTOFF, str(path)
    )

    sql = f"""SELECT {", ".join(join_keys)}, airtime, flightdate FROM {FLIGHTS}
              WHERE flown AND distance > 0 AND airtime > 0"""
    flights = run_sql(sql, sample_dir).drop_null().to_pandas()
    train = flights[flights.flightdate < CUTOFF]
    test = flights[flights.flightdate >= CUTOFF].merge(
        scored_df.toPandas(), on=join_keys
    )
    baseline_predictions = np.polyval(
        np.polyfit(train.distance, train.airtime, 1), test.distance
    )
    model_error = (test.airtime - test.predicted_airtime).abs()
    baseline_error = (test.airtime - baseline_predictions).abs()
    assert len(test) == len(flights) - len(train)
    assert model_error.mean() < 0.7 * baseline_error.mean()
    assert read_quality_report(path)["model"]["mean_absolute_error"] == pytest.approx(
        model_error.mean()
    )
    baseline_metrics = read_quality_report(path)["distance_line"]
    assert baseline_metrics["mean_absolute_error"] == pytest.approx(
        baseline_error.mean()
    )

    is_unseen_route = ~test.set_index(join_keys[:2]).index.isin(
        train.set_index(join_keys[:2]).index
    )
    assert (
        model_error[is_unseen_route].mean()
        < 0.8 * baseline_error[is_unseen_route].mean()
    )
    loaded_model = air_time.AirTimeModel.load(spark, str(path))
    assert_same_rows(loaded_model.score(scored_df.drop("predicted_airtime")), scored_df)


def test_forecast_beats_both_baselines_without_data_leakage(
    spark, tmp_path, sample_dir
):
    flights_df = read_flights(spark, sample_dir)
    start = queries.FORECAST_START
    result_df = forecast.backtest(flights_df, start, str(tmp_path))
    sql = f"SELECT originairportid, flightdate, sum(delay)::BIGINT FROM {FLIGHTS} GROUP BY ALL"
    totals = {
        row[:2]: row[2]
        for row in collect_sorted_rows(run_sql(sql, sample_dir).drop_null())
    }

    rows = collect_sorted_rows(result_df)
    assert len(rows) == 28 * len({airport for airport, date in totals if date < start})
    errors = dict.fromkeys(["model", "zero", "last_week"], 0.0)
    for airport, date, actual, forecast_minutes in rows:
        assert actual == totals.get((airport, date), 0) and forecast_minutes >= 0
        same_weekday = start + datetime.timedelta((date - start).days % 7 - 7)
        for name, prediction in zip(
            errors, (forecast_minutes, 0, totals.get((airport, same_weekday), 0))
        ):
            errors[name] += (actual - prediction) ** 2
    assert errors["model"] < min(errors["zero"], errors["last_week"])
    reported_errors = {
        name: row["squared_error"]
        for name, row in read_quality_report(tmp_path).items()
    }
    assert reported_errors == pytest.approx(errors)

    train_only_result_df = forecast.backtest(
        flights_df.where(F.col("flightdate") < start), start, f"{tmp_path}/blind"
    )
    assert_same_rows(
        train_only_result_df.drop("actual_minutes"), result_df.drop("actual_minutes")
    )


def test_models_are_robust_to_heavily_duplicated_flight(spark, tmp_path, sample_dir):
    flights_df = read_flights(spark, sample_dir)
    single_flight_df = (
        flights_df.where("flightdate > '2019-03-04' AND nasdelay > 0")
        .sort(flights_df.columns)
        .limit(1)
    )
    skewed_df = flights_df.union(
        single_flight_df.withColumn("n", F.expr("explode(sequence(1, 12000))")).drop(
            "n"
        )
    )

    forecast.backtest(skewed_df, queries.FORECAST_START, str(tmp_path / "forecast"))
    errors = {
        name: row["squared_error"]
        for name, row in read_quality_report(tmp_path / "forecast").items()
    }
    assert min(errors, key=errors.get) == "model"

    delay_risk.train_and_score(skewed_df, CUTOFF, str(tmp_path / "risk"))
    metrics = read_quality_report(tmp_path / "risk")
    assert metrics["model"]["roc_area"] > metrics["hourly_rate"]["roc_area"] + 0.02


def test_clusters_are_converged_and_compact(spark, sample_dir):
    airports = queries.cluster_airports_by_cause(spark, sample_dir).toPandas()
    points = airports[list(SHARE_COLUMNS)].to_numpy()
    centroids = airports.groupby("cluster_no")[list(SHARE_COLUMNS)].mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), airports.cluster_no - 1]
    assert points.sum(axis=1) == pytest.approx(1)
    assert assigned_distances == pytest.approx(distances.min(axis=1))
    assert (assigned_distances**2).sum() < 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert list(airports.sort_values("originairportid").cluster_no.unique()) == [
        1,
        2,
        3,
        4,
    ]


def test_cluster_count_is_capped_by_distinct_cause_shares(spark):
    delays = [
        {"nasdelay": 5},
        {"weatherdelay": 9, "nasdelay": -9},
        {"nasdelay": 50},
        {"nasdelay": 0},
    ]
    flights_df = make_flights_df(
        spark, *(make_flight(originairportid=n, **d) for n, d in enumerate(delays))
    )
    clustered_df = cluster_by_cause_shares(flights_df)
    assert collect_sorted_rows(clustered_df, "originairportid", "cluster_no") == [
        (0, 1),
        (1, 2),
        (2, 1),
    ]


def test_additive_fit_matches_ridge_regression(spark):
    df = spark.range(300).selectExpr(
        "nullif(id % 3, 0) AS a",
        "floor(sqrt(id % 25)) AS b",
        "hash(id) % 50 + id % 3 * 9 AS y",
    )
    cells_df = df.groupBy("a", "b").agg(
        F.count("*").alias("weight"), F.sum("y").alias("y")
    )
    formulas = [additive.Formula("y", "ab", shrinkage=300), additive.Formula("y", "ab")]
    with intermediates(spark) as materialize:
        fit = additive.backfit(materialize(cells_df), formulas, [1.0, 1.0], materialize)
        effects = [
            e[0]
            for name in "ab"
            for _, e in collect_sorted_rows(fit.effects[name], "level", "effect")
        ]

    data = df.toPandas().fillna(0)
    indicators = [data.a == level for level in range(3)] + [
        data.b == level for level in range(5)
    ]
    design = np.column_stack(indicators).astype(float)
    ridge_coefs = (
        np.linalg.pinv(design.T @ design + 300 * np.eye(8), hermitian=True)
        @ design.T
        @ data.y
    )
    ols_coefs = (
        np.linalg.pinv(design.T @ design, 1e-9, hermitian=True) @ design.T @ data.y
    )
    assert effects == pytest.approx(ridge_coefs, abs=1e-3)
    assert fit.explained[1] == pytest.approx(((design @ ols_coefs) ** 2).sum())


def test_extra_backfit_iterations_do_not_rescan_input(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    cells_df = spark.range(40).selectExpr(
        "id % 3 a", "id % 7 div 2 b", "1 + id % 5 weight", "id y"
    )
    cells_df = cells_df.mapInArrow(count_rows, cells_df.schema)
    formulas = [additive.Formula("y", "ab")]
    with intermediates(spark) as materialize:
        coarse_fit = additive.backfit(cells_df, formulas, [1e9], materialize)
        coarse_rows_read = rows_read.value
        converged_fit = additive.backfit(cells_df, formulas, [0.01], materialize)
    assert (
        converged_fit.explained[0] > coarse_fit.explained[0]
        and rows_read.value == 2 * coarse_rows_read
    )


def test_backfit_converges_quickly_with_nearly_collinear_factors(spark):
    # The target is 1 or -1 depending only on b, and a differs from b in 1 of every 201 rows.
    cells_df = spark.range(4).selectExpr(
        "id div 2 a", "id % 2 b", "if(a = b, 200, 1) weight"
    )
    cells_df = cells_df.selectExpr("*", "weight * (2 * b - 1) y")
    materialized_dfs = []
    with intermediates(spark) as materialize:

        def materialize_with_limit(df):
            materialized_dfs.append(df)
            assert len(materialized_dfs) < 2 * 100
            return materialize(df)

        fit = additive.backfit(
            cells_df, [additive.Formula("y", "ab")], [1e-3], materialize_with_limit
        )
    assert fit.explained[0] == pytest.approx(402, abs=0.03)


def test_high_cardinality_airport_factor_keeps_all_levels(spark):
    delays = [(n % 1200, n % 7 + 60 * (800 <= n % 1200 < 1000)) for n in range(6000)]
    flights_df = make_flights_df(
        spark, *(make_flight(originairportid=a, weatherdelay=d) for a, d in delays)
    )
    row = (
        rank_factors(flights_df)
        .where("cause = 'weatherdelay' AND factor = 'airport'")
        .first()
    )
    assert row.levels == 1200 and 800 <= int(row.worst_level) < 1000
    assert row.worst_effect > 0 and row.explained_share > 0.9


def test_forecast_tracks_level_shift_and_stays_positive_for_inactive_airport(spark):
    history_df = spark.range(1, 701).selectExpr(
        "explode(if(id > 400, array(1L, 2L), array(1L))) AS originairportid",
        f"date_sub(DATE'{queries.FORECAST_START}', int(id)) AS flightdate",
        "if(id <= 300, 50L, 1L) AS flights",
        "if(id <= 300, 500L, 10L) AS delay_minutes",
    )
    result_df = forecast.forecast(history_df, queries.FORECAST_START, days=1)
    (_, growing_forecast), (_, inactive_forecast) = collect_sorted_rows(
        result_df, "originairportid", "forecast_minutes"
    )
    assert (
        growing_forecast == pytest.approx(500, rel=0.05) and 0 < inactive_forecast < 1
    )


def test_confounded_factor_explains_no_additional_variance(spark):
    rng, rows = random.Random(5), []
    for _ in range(4000):
        airport = rng.randrange(6)
        hour = rng.randrange(6, 22)
        rows.append(
            make_flight(
                originairportid=airport,
                operating_airline=(
                    "AA" if (airport == 0) == (rng.random() < 0.9) else "BB"
                ),
                crsdeptime=100 * hour,
                weatherdelay=30 * (airport == 0) + rng.randrange(20),
                lateaircraftdelay=hour + rng.randrange(20),
            )
        )
    rankings = {
        (row.cause, row.factor): row
        for row in rank_factors(make_flights_df(spark, *rows)).collect()
    }
    airport = rankings["weatherdelay", "airport"]
    carrier = rankings["weatherdelay", "carrier"]
    assert len(rankings) == 5 * len(CAUSES)
    assert (airport.factor_rank, airport.worst_level) == (
        1,
        "0",
    ) and airport.explained_share > 0.3
    assert carrier.explained_share < 0.001 and carrier.explained_share_alone > 0.3
    assert rankings["lateaircraftdelay", "hour"].factor_rank == 1


def test_flags_only_anomalous_files(spark, sample_dir):
    raw_df = read_extracts(spark, sample_dir)
    # Hash the records into evenly sized files, then inject anomalies into five of them.
    bucketed_df = raw_df.withColumn(
        "source_file", F.expr("string(pmod(hash(source_file, line_no), 20))")
    )
    corrupted_df = bucketed_df.where(
        "source_file != '4' OR line_no % 40 = 0"
    ).withColumns(
        {
            "distance": F.expr(
                "if(source_file = '0', string(try_cast(distance AS double) * 1.6), distance)"
            ),
            "cancelled": F.expr(
                "if(source_file = '1' AND line_no % 3 = 0, '1', cancelled)"
            ),
            "wheelsoff": F.expr("if(source_file = '2', '12:30', wheelsoff)"),
            "operating_airline": F.expr(
                "if(source_file = '3', 'new', operating_airline)"
            ),
        }
    )
    flagged_df = flag_suspect_files(
        read_flights(spark, sample_dir), corrupted_df
    ).where("suspect")
    assert collect_sorted_rows(flagged_df, "source_file", "worst_measure") == [
        ("0", "log_speed"),
        ("1", "cancelled_share"),
        ("2", "incomplete_share"),
        ("3", "carrier_familiarity"),
        ("4", "records"),
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.predict_delay_risk, "risk"),
        (queries.predict_air_time, "predicted_airtime"),
        (queries.forecast_airport_delay, "forecast_minutes"),
        (queries.cluster_airports_by_cause, "cluster_no"),
        (queries.rank_delay_drivers, "explained_share"),
        (queries.detect_suspect_deliveries, "score"),
    ],
)
def test_results_are_finite_on_edge_case_and_empty_input(
    spark, request, folder, query, column
):
    values = query(spark, request.getfixturevalue(folder)).toArrow()[column].to_pylist()
    assert values or folder == "empty_dir"
    assert all(0 <= value < float("inf") for value in values)
