"""Predict a scheduled flight's delay probability from features known before departure."""

from __future__ import annotations

import datetime
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.folders import Folder
from flightlens.functions.clocks import clock_hour, is_valid_clock
from flightlens.functions.delays import is_cancelled, total_delay
from flightlens.functions.lookups import lookup
from flightlens.models.holdout import report_quality, split_at
from flightlens.operators.columns import filter_all_not_null
from flightlens.schemas import SCHEDULED_FLIGHT_KEY
from flightlens.scratch import materialize

# Prior standard deviation of an effect on the log-odds. Categories with few flights are
# shrunk toward zero accordingly.
TYPICAL_EFFECT = 0.15

_CATEGORICAL_FEATURES = (
    "operating_airline",
    "originairportid",
    "hour",
    "weekday",
    "month_of_year",
)
_CYCLICAL_FEATURES = ("hour_sine", "hour_cosine")
_CELL_EFFECT_COLUMNS = tuple(f"own_effect_{bucket}" for bucket in range(16))
_HASHED_FEATURES = 1 << 15
_RISK_BINS = 10_000


@dataclass(frozen=True)
class DelayRiskModel:
    """Logistic regression on carrier, origin, hour, weekday and month.

    Features are hashed, so unseen categories need no special handling. The overall and hourly
    delay rates of the training data are kept as baselines.
    """

    classifier: LogisticRegressionModel
    overall_rate: float
    hourly_rates: Mapping[str, float]

    @classmethod
    def train(cls, flights: DataFrame) -> DelayRiskModel:
        """Train on typed flight records, giving each flight full weight.

        Flights with identical features are first aggregated into one cell. A cell may deviate from
        what its features predict, so it gets its own hashed effect, whose prior widens with the
        cell's size. This prevents one large cell from skewing the effects it shares with others.
        """
        cells = materialize(
            _with_categorical_features(_filter_flown_flights(flights))
            .groupBy(*_CATEGORICAL_FEATURES)
            .agg(*_flight_count_aggregates())
        )
        hourly_counts = (
            cells.groupBy("hour").sum("flights", "delayed_flights").collect()
        )
        flight_count = sum(row[1] for row in hourly_counts)
        delayed_count = sum(row[2] for row in hourly_counts)
        classifier = LogisticRegression(
            weightCol="weight",
            regParam=1 / (TYPICAL_EFFECT**2 * (flight_count + 2)),
            standardization=False,
            tol=1e-3,
        ).fit(
            _with_features(
                _to_weighted_examples(_with_cell_effects(cells)), _CELL_EFFECT_COLUMNS
            )
        )
        hourly_rates = {
            str(hour): delayed / total
            for hour, total, delayed in hourly_counts
            if hour is not None
        }
        return cls(
            classifier,
            delayed_count / flight_count if flight_count else 0.5,
            hourly_rates,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DelayRiskModel:
        """Load a model written by ``save``."""
        baselines = json.loads(Folder(spark, path).read_text("baselines.json"))
        return cls(LogisticRegressionModel.load(f"{path}/classifier"), **baselines)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        baselines = {
            "overall_rate": self.overall_rate,
            "hourly_rates": self.hourly_rates,
        }
        with Folder(spark, path).create_atomically() as staging_dir:
            self.classifier.save(f"{staging_dir.uri}/classifier")
            staging_dir.write_text("baselines.json", json.dumps(baselines))

    def score(self, schedule: DataFrame) -> DataFrame:
        """Add ``risk``, from 0 to 1, to rows with a date, airline, origin and departure time."""
        scored = self.classifier.transform(
            _with_features(_with_categorical_features(schedule))
        )
        return scored.select(
            *schedule.columns, vector_to_array("probability")[1].alias("risk")
        )

    def evaluate(self, scored: DataFrame) -> DataFrame:
        """Compute the mean squared error and ROC AUC of the model and both baselines."""
        predictions = scored.withColumns(
            {
                "model": F.col("risk"),
                "overall_rate": F.lit(self.overall_rate),
                "hourly_rate": lookup(
                    self.hourly_rates, _scheduled_hour(), self.overall_rate
                ),
                "punctual": F.col("flights") - F.col("delayed_flights"),
            }
        ).unpivot(
            ids=["delayed_flights", "punctual"],
            values=["model", "overall_rate", "hourly_rate"],
            variableColumnName="predictor",
            valueColumnName="p",
        )
        score_totals = predictions.groupBy("predictor", "p").agg(
            F.expr("double(sum(delayed_flights)) AS delayed"),
            F.expr("double(sum(punctual)) AS punctual"),
            F.expr(
                "sum(delayed_flights * pow(1 - p, 2) + punctual * pow(p, 2)) AS squared_error"
            ),
        )
        # Ranks are exact; binning only distributes the cumulative sum across tasks.
        score_totals = score_totals.withColumn("band", F.floor(F.col("p") * _RISK_BINS))
        bins = score_totals.groupBy("predictor", "band").agg(
            F.sum("punctual").alias("in_band")
        )
        cumsum_across_bins = F.sum("in_band").over(
            Window.partitionBy("predictor").orderBy("band")
        )
        bins = bins.withColumn("below_band", cumsum_across_bins - F.col("in_band"))
        cumsum_within_bin = F.sum("punctual").over(
            Window.partitionBy("predictor", "band").orderBy("p")
        )
        return (
            score_totals.join(bins, ["predictor", "band"])
            .withColumn(
                "outranked",
                F.col("below_band") + cumsum_within_bin - F.col("punctual") / 2,
            )
            .groupBy("predictor")
            .agg(
                F.expr(
                    "sum(squared_error) / sum(delayed + punctual) AS mean_squared_error"
                ),
                F.try_divide(
                    F.expr("sum(delayed * outranked)"),
                    F.expr("sum(delayed) * sum(punctual)"),
                ).alias("roc_area"),
            )
        )


def compute_delay_outcomes(flights: DataFrame) -> DataFrame:
    """Count ``flights`` and ``delayed_flights`` per scheduled flight, excluding cancellations."""
    return (
        _filter_flown_flights(flights)
        .groupBy(*SCHEDULED_FLIGHT_KEY)
        .agg(*_flight_count_aggregates())
    )


def train_and_score(
    flights: DataFrame, cutoff: datetime.date, model_path: str
) -> DataFrame:
    """Train on flights before ``cutoff``, save the model, and score and evaluate the holdout."""
    train_df, holdout_df = split_at(flights, cutoff)
    model = DelayRiskModel.train(train_df)
    model.save(flights.sparkSession, model_path)
    scored = materialize(model.score(compute_delay_outcomes(holdout_df)))
    report_quality(model.evaluate(scored), model_path)
    return scored


def _filter_flown_flights(flights: DataFrame) -> DataFrame:
    return filter_all_not_null(flights.filter(~is_cancelled()), SCHEDULED_FLIGHT_KEY)


def _flight_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("flights"),
        F.count_if(total_delay() > 0).alias("delayed_flights"),
    ]


def _with_cell_effects(cells: DataFrame) -> DataFrame:
    """Add ``_CELL_EFFECT_COLUMNS``, populating only the column that each cell hashes to.

    The value is the log ratio of the cell's size to the mean cell size, floored at zero.
    """
    (mean_size,) = cells.agg(F.avg("flights")).first()
    bucket = F.pmod(F.xxhash64(*_CATEGORICAL_FEATURES), len(_CELL_EFFECT_COLUMNS))
    log_size_ratio = F.greatest(F.log(F.col("flights") / (mean_size or 1)), F.lit(0.0))
    effects = {
        name: F.when(bucket == index, log_size_ratio)
        for index, name in enumerate(_CELL_EFFECT_COLUMNS)
    }
    return cells.withColumns(effects)


def _to_weighted_examples(cells: DataFrame) -> DataFrame:
    """Unpivot each cell's delayed and on-time counts into rows with ``label`` and ``weight``."""
    class_counts = F.expr(
        "stack(2, 1D, delayed_flights, 0D, flights - delayed_flights) AS (label, cases)"
    )
    examples = cells.select("*", class_counts).withColumn(
        "weight", F.col("cases").cast("double")
    )
    # One pseudo-observation per class keeps the odds finite if the data contains only one class.
    prior = cells.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) label", "1D weight"
    )
    return examples.filter("cases > 0").unionByName(prior, allowMissingColumns=True)


def _scheduled_hour() -> Column:
    return F.when(is_valid_clock("crsdeptime"), clock_hour("crsdeptime"))


def _with_categorical_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "hour": _scheduled_hour(),
            "weekday": F.weekday("flightdate"),
            "month_of_year": F.month("flightdate"),
        }
    )


def _with_features(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Add hashed ``features``, with a cyclical hour encoding to smooth hours with few flights."""
    angle = F.col("hour") * (2 * math.pi / 24)
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES,
        inputCols=[*_CATEGORICAL_FEATURES, *_CYCLICAL_FEATURES, *extra_cols],
        categoricalCols=list(_CATEGORICAL_FEATURES),
        outputCol="features",
    )
    return hasher.transform(
        df.withColumns(dict(zip(_CYCLICAL_FEATURES, (F.sin(angle), F.cos(angle)))))
    )
