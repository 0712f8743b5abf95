"""Predict the air time between two airports, including on routes not seen in training."""

from __future__ import annotations

import datetime
import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.folders import Folder, escape_glob
from flightlens.functions.delays import is_cancelled
from flightlens.models.additive import Formula, backfit
from flightlens.models.holdout import report_quality, split_at
from flightlens.operators.columns import filter_all_not_null
from flightlens.operators.distribution import broadcast_if_small, union_all
from flightlens.schemas import ROUTE_KEY
from flightlens.scratch import checkpoint, intermediates, materialize

# Typical residual from the linear fit for a correctly recorded air time.
TYPICAL_ERROR_MINUTES = 45.0

_REWEIGHTING_ITERATIONS = 4
_LEG_COLUMNS = (*ROUTE_KEY, "distance")


class LinearFit(NamedTuple):
    """Air time as a linear function of distance."""

    intercept: float
    slope: float

    def minutes(self) -> Column:
        return self.intercept + self.slope * F.col("distance")


@dataclass(frozen=True)
class AirTimeModel:
    """Linear regression on distance with additive origin and destination effects.

    The effects capture long approaches and the prevailing wind, whose impact depends on the
    east-west distance between the airports. They generalise to new routes between known airports;
    an unseen airport has zero effect. ``baseline`` is the ordinary least-squares fit, kept for
    comparison.
    """

    line: LinearFit
    airports: DataFrame
    baseline: LinearFit

    @classmethod
    def train(
        cls, flights: DataFrame, error_scale: float = TYPICAL_ERROR_MINUTES
    ) -> AirTimeModel:
        """Fit the regression to all timed flights, then fit airport effects to its residuals.

        Data entry errors make the residuals heavy-tailed, so they are modelled as Cauchy with
        scale ``error_scale``. The likelihood is maximised by iteratively reweighted least squares,
        starting from the median minutes per mile. An infinite scale gives ordinary least squares.
        """
        timed_flights = filter_timed_flights(flights)
        median_pace = F.percentile_approx(F.col("airtime") / F.col("distance"), 0.5)
        line = LinearFit(0.0, timed_flights.agg(median_pace).first()[0] or 0.0)

        def cauchy_weight() -> Column:
            return F.col("flights") / (
                1 + ((F.col("airtime") - line.minutes()) / error_scale) ** 2
            )

        with intermediates(flights.sparkSession) as store:
            air_time_counts = store(_count_by_air_time(timed_flights))
            baseline = _fit_line(air_time_counts, F.col("flights"))
            for _ in range(_REWEIGHTING_ITERATIONS):
                line = _fit_line(air_time_counts, cauchy_weight())
            residual_sum = F.sum(
                cauchy_weight() * (F.col("airtime") - line.minutes())
            ).alias("excess")
            routes = store(
                air_time_counts.groupBy(*ROUTE_KEY).agg(
                    F.sum(cauchy_weight()).alias("weight"), residual_sum
                )
            )
            tolerance = 0.01 * (routes.agg(F.sum("weight")).first()[0] or 1.0)
            fit = backfit(
                routes, [Formula("excess", ROUTE_KEY, shrinkage=1)], [tolerance], store
            )
            airport_effects = union_all(
                effects.selectExpr(
                    f"'{airport_col}' side", "level airportid", "effect[0] minutes"
                )
                for airport_col, effects in fit.effects.items()
            )
            return cls(line, materialize(airport_effects), baseline)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AirTimeModel:
        """Load a model written by ``save``."""
        line, baseline = json.loads(Folder(spark, path).read_text("lines.json"))
        airport_effects = spark.read.parquet(f"{escape_glob(path)}/airports")
        return cls(LinearFit(*line), airport_effects, LinearFit(*baseline))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        with Folder(spark, path).create_atomically() as staging_dir:
            self.airports.write.parquet(f"{staging_dir.uri}/airports")
            staging_dir.write_text("lines.json", json.dumps([self.line, self.baseline]))

    def score(self, legs: DataFrame) -> DataFrame:
        """Add ``predicted_airtime`` to rows with an origin, a destination and a distance."""
        joined, minutes = legs, self.line.minutes()
        for airport_col in ROUTE_KEY:
            effects = self.airports.filter(F.col("side") == airport_col).select(
                "airportid", "minutes"
            )
            joined = joined.join(
                broadcast_if_small(effects.toDF(airport_col, f"_{airport_col}")),
                airport_col,
                "left",
            )
            minutes += F.zeroifnull(f"_{airport_col}")
        prediction = F.greatest(minutes, F.lit(1.0)).alias("predicted_airtime")
        return joined.select(*legs.columns, prediction)

    def evaluate(self, air_time_counts: DataFrame) -> DataFrame:
        """Compute the mean absolute error of the model and baseline, weighted by ``flights``."""
        predictions = self.score(air_time_counts).withColumns(
            {
                "model": F.col("predicted_airtime"),
                "distance_line": self.baseline.minutes(),
            }
        )
        mae = F.expr(
            "sum(abs(airtime - guess) * flights) / sum(flights) AS mean_absolute_error"
        )
        predictors = ["model", "distance_line"]
        unpivoted = predictions.unpivot(
            ["airtime", "flights"], predictors, "predictor", "guess"
        )
        return unpivoted.groupBy("predictor").agg(mae)


def filter_timed_flights(flights: DataFrame) -> DataFrame:
    """Keep non-cancelled flights with a date, both airports, and positive distance and air time."""
    flown = flights.filter(~is_cancelled()).filter("distance > 0 AND airtime > 0")
    return filter_all_not_null(flown, ["flightdate", *ROUTE_KEY])


def train_and_score(
    flights: DataFrame, cutoff: datetime.date, model_path: str
) -> DataFrame:
    """Train on flights before ``cutoff``, save the model, and score and evaluate holdout routes."""
    train_df, holdout_df = split_at(flights, cutoff)
    model = AirTimeModel.train(train_df)
    model.save(flights.sparkSession, model_path)
    air_time_counts = checkpoint(_count_by_air_time(filter_timed_flights(holdout_df)))
    report_quality(model.evaluate(air_time_counts), model_path)
    avg_air_time = F.expr("sum(airtime * flights) / sum(flights) AS avg_airtime")
    return model.score(
        air_time_counts.groupBy(*_LEG_COLUMNS).agg(
            F.sum("flights").alias("flights"), avg_air_time
        )
    )


def _count_by_air_time(timed_flights: DataFrame) -> DataFrame:
    return timed_flights.groupBy(*_LEG_COLUMNS, "airtime").agg(
        F.count("*").alias("flights")
    )


def _fit_line(air_time_counts: DataFrame, weight: Column) -> LinearFit:
    """Fit air time to distance by weighted least squares.

    The slope is zero if distance is constant. Both coefficients are zero for empty input.
    """
    x, y = F.col("distance").cast("double"), F.col("airtime").cast("double")
    means = (
        F.zeroifnull(F.sum(weight * value) / F.sum(weight))
        for value in (x, y, x * x, x * y)
    )
    x, y, mean_xx, mean_xy = air_time_counts.agg(*means).first()
    slope = (
        (mean_xy - x * y) / (mean_xx - x * x)
        if mean_xx - x * x > 1e-12 * mean_xx
        else 0.0
    )
    return LinearFit(y - slope * x, slope)
