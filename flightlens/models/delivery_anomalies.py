"""Detect delivered files that are anomalous compared with previously loaded flights.

For each measure, the historical data provides a baseline mean, a per-flight variance and a
between-month variance. A file's ``deviation`` is its z-score against that baseline. The standard
error includes both variances, so small files are not flagged for sampling noise and large files are
not flagged for seasonality. A file's record count is compared with that of the other deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.clocks import clock_minutes
from flightlens.functions.delays import is_cancelled, total_delay
from flightlens.operators.cleaning import convert_records
from flightlens.operators.distribution import broadcast_if_small
from flightlens.quality.facts import with_broken_rules
from flightlens.schemas import CAUSES, FACT_COLUMNS
from flightlens.scratch import checkpoint

ANOMALY_THRESHOLD = 5.0

# Even with uniform delivery sizes, a file must differ by a factor of about 3 to be flagged.
_MIN_VOLUME_SPREAD = 0.22

# The interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349

_CODE_COLUMNS = {"carrier": "operating_airline", "origin": "originairportid"}


def flag_suspect_files(
    history: DataFrame, raw: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return one row per file with its largest absolute deviation (``score``) and ``suspect`` flag.

    ``reasons`` lists every measure that deviates by more than ``threshold``, with its direction.
    """
    abs_deviation = F.abs("deviation")
    worst = F.max(
        F.struct(abs_deviation.alias("size"), "measure", "observed", "expected")
    )
    direction = F.when(F.col("deviation") > 0, "high").otherwise("low")
    reason = F.when(abs_deviation > threshold, F.concat_ws(" ", "measure", direction))
    return (
        compute_deviations(history, raw)
        .groupBy("source_file", "records")
        .agg(
            (worst["size"] > threshold).alias("suspect"),
            worst["size"].alias("score"),
            worst["measure"].alias("worst_measure"),
            worst["observed"].alias("observed"),
            worst["expected"].alias("expected"),
            F.array_join(F.sort_array(F.collect_list(reason)), ", ").alias("reasons"),
        )
    )


def compute_deviations(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute ``observed``, ``expected`` and ``deviation`` for each file and ``measure``."""
    frequencies = {
        prefix: _count_code_frequencies(history, code_col, prefix)
        for prefix, code_col in _CODE_COLUMNS.items()
    }
    monthly_stats = _aggregate_measures(
        history, F.trunc("flightdate", "month").alias("month_start"), frequencies
    )
    file_stats = _aggregate_measures(
        convert_records(raw, ["source_file"]), F.col("source_file"), frequencies
    )
    standard_error = F.sqrt(F.col("scatter") / F.col("filled") + F.col("drift") + 1e-12)
    deviations = (
        file_stats.join(_compute_baselines(monthly_stats), "measure")
        .withColumn(
            "deviation", (F.col("level") - F.col("usual_level")) / standard_error
        )
        .select(
            "source_file", "records", "measure", "observed", "expected", "deviation"
        )
    )
    return deviations.unionByName(
        _volume_deviations(file_stats.select("source_file", "records").distinct())
    )


def _boolean_measures() -> dict[str, Column]:
    """Return the boolean per-flight measures."""
    is_flown = ~is_cancelled()
    required_cols = [
        name for name in FACT_COLUMNS if name not in (*CAUSES, "cancelled")
    ]
    has_nulls = F.expr(" OR ".join(f"{name} IS NULL" for name in required_cols))
    return {
        "cancelled_share": ~is_flown,
        "delayed_share": F.when(is_flown, total_delay() > 0),
        "incomplete_share": F.when(is_flown, has_nulls),
        "faulty_share": F.col("broken_rules") != "",
    }


def _numeric_measures() -> dict[str, Column]:
    """Return the numeric per-flight measures, log-scaling long-tailed ones to dampen outliers."""
    return {
        "log_delay": F.log(total_delay()),
        "log_distance": F.log("distance"),
        "log_speed": F.log("distance") - F.log("airtime"),
        "log_overrun": F.log("actualelapsedtime") - F.log("crselapsedtime"),
        "departure_minute": clock_minutes("crsdeptime"),
        "carrier_familiarity": F.expr("log1p(coalesce(carrier_flights, 0))"),
        "origin_familiarity": F.expr("log1p(coalesce(origin_flights, 0))"),
    }


def _count_code_frequencies(
    history: DataFrame, code_col: str, prefix: str
) -> DataFrame:
    """Count historical flights for each value of ``code_col``."""
    return broadcast_if_small(
        history.groupBy(code_col).agg(F.count("*").alias(f"{prefix}_flights"))
    )


def _aggregate_measures(
    flights: DataFrame, group_col: Column, frequencies: dict[str, DataFrame]
) -> DataFrame:
    """Compute the ``observed`` mean, ``level`` and per-flight ``variance`` by group and measure.

    For proportions, ``level`` is the arcsine transform of the mean, which stabilises the variance
    at 1 even for rare events.
    """
    for prefix, counts in frequencies.items():
        flights = flights.join(counts, _CODE_COLUMNS[prefix], "left")
    share_measures = _boolean_measures()
    measure_cols = [
        expr.cast("double").alias(name)
        for name, expr in (share_measures | _numeric_measures()).items()
    ]
    measures_df = with_broken_rules(flights).select(group_col, *measure_cols)
    group_key, *measure_names = measures_df.columns
    stats_sql = ", ".join(
        f"'{n}', count({n}), avg({n}), var_pop({n})" for n in measure_names
    )
    stats = measures_df.groupBy(group_key).agg(
        F.count("*").alias("records"),
        F.expr(
            f"stack({len(measure_names)}, {stats_sql}) AS (measure, filled, observed, variance)"
        ),
    )
    is_share = F.col("measure").isin(*share_measures)
    observed = F.col("observed")
    return checkpoint(
        stats.filter("filled > 0").withColumns(
            {
                "level": F.when(is_share, 2 * F.asin(F.sqrt(observed))).otherwise(
                    observed
                ),
                "variance": F.when(is_share, 1.0).otherwise(F.col("variance")),
            }
        )
    )


def _compute_baselines(monthly_stats: DataFrame) -> DataFrame:
    """Compute each measure's mean and variance within (``scatter``) and between (``drift``) months."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("filled")) / F.sum("filled")

    level = F.col("level")
    within_variance = weighted_mean(F.col("variance"))
    sampling_variance = (F.count("*") - 1) * within_variance / F.sum("filled")
    return monthly_stats.groupBy("measure").agg(
        weighted_mean(F.col("observed")).alias("expected"),
        weighted_mean(level).alias("usual_level"),
        within_variance.alias("scatter"),
        F.greatest(
            weighted_mean(level**2) - weighted_mean(level) ** 2 - sampling_variance,
            sampling_variance,
        ).alias("drift"),
    )


def _volume_deviations(record_counts: DataFrame) -> DataFrame:
    """Compute a robust z-score of each file's log record count against the median delivery."""
    quartiles = record_counts.agg(
        F.percentile_approx(F.log("records"), [0.25, 0.5, 0.75])
    ).first()[0]
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    robust_std = max((q3 - q1) / _NORMAL_IQR, _MIN_VOLUME_SPREAD)
    return record_counts.withColumns(
        {
            "measure": F.lit("records"),
            "observed": F.col("records").cast("double"),
            "expected": F.exp(F.lit(median)),
            "deviation": (F.log("records") - median) / robust_std,
        }
    )
