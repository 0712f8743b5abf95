"""Predefined queries that run the models on the tables in a data directory.

Models and their quality reports are written to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from flightlens.models import air_time, delay_risk
from flightlens.models.airport_types import cluster_by_cause_shares
from flightlens.models.delay_factors import rank_factors
from flightlens.models.delivery_anomalies import flag_suspect_files
from flightlens.models.forecast import backtest
from flightlens.scratch import scratch_folder
from flightlens.sources.tables import read_extracts, read_flights

TRAINING_CUTOFF = datetime.date(2019, 7, 1)
FORECAST_START = datetime.date(2019, 12, 1)


def predict_delay_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past flights and predict the delay probability of each later scheduled flight."""
    model_path = scratch_folder(spark, "delay-risk")
    return delay_risk.train_and_score(
        read_flights(spark, data_dir), TRAINING_CUTOFF, model_path
    )


def predict_air_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past flights and return predicted and actual air time for each holdout route."""
    model_path = scratch_folder(spark, "air-time")
    return air_time.train_and_score(
        read_flights(spark, data_dir), TRAINING_CUTOFF, model_path
    )


def forecast_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily delay minutes per airport, alongside the actuals."""
    report_dir = scratch_folder(spark, "forecast")
    return backtest(read_flights(spark, data_dir), FORECAST_START, report_dir)


def cluster_airports_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their distribution of delay causes."""
    return cluster_by_cause_shares(read_flights(spark, data_dir))


def rank_delay_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carrier, airport, hour, season and distance by individual contribution to each cause."""
    return rank_factors(read_flights(spark, data_dir))


def detect_suspect_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source files whose volume or values deviate from the stored flights."""
    return flag_suspect_files(
        read_flights(spark, data_dir), read_extracts(spark, data_dir)
    )
