"""Quality checks on the raw records of each source file as they are loaded into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions import text_values
from flightlens.functions.delays import LATE_ARRIVAL_MINUTES, sum_or_zero, total_delay
from flightlens.operators import cleaning
from flightlens.operators.corrections import (
    FLIGHT_KEY,
    RECENCY_COLUMNS,
    flight_versions,
    has_complete_key,
)
from flightlens.operators.distribution import repartition_by_size
from flightlens.schemas import ACTUAL_COLUMNS, FACT_COLUMNS, ROUTE_KEY
from flightlens.scratch import checkpoint

CAST_OUTCOMES = ("missing", "unreadable", "out_of_range", "truncated", "intact")

# Estimated row size of one pair of file names.
_PAIR_BYTES = 256
_FILES_PER_CHUNK = 64


def reconcile(raw_df: DataFrame) -> DataFrame:
    """Count each file's raw, duplicate (raw and fact level), loaded, cancelled and masked rows."""
    # File names have long common prefixes, so put them last in the sort key.
    group_columns = [*FACT_COLUMNS, *cleaning.CAST_LOSS_COLUMNS, "source_file"]
    discarded = F.struct(*cleaning.normalized_extra_columns()).alias("discarded")
    records = cleaning.to_comparable_records(raw_df, ["source_file", discarded])
    variant_counts = cleaning.count_variants(records, group_columns, "discarded")
    has_actuals = F.coalesce(*ACTUAL_COLUMNS).isNotNull()
    return variant_counts.groupBy("source_file").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(F.col("copies") - F.col("variants")).alias("raw_repeats"),
        F.sum(F.col("variants") - 1).alias("fact_repeats"),
        F.count("*").alias("loaded_rows"),
        F.count_if("cancelled").alias("cancelled_rows"),
        F.count_if(F.col("cancelled") & has_actuals).alias("masked_rows"),
    )


def file_overlaps(raw_df: DataFrame) -> DataFrame:
    """Return file pairs that share flights, with the overlap as a fraction of the smaller file.

    To avoid a self-join, flights are first counted by the set of files that contain them. Pairs are
    generated once per file set regardless of its flight count, and every generated pair appears in
    the result. Pair generation for a large set is distributed across tasks.
    """
    distinct_flights = cleaning.convert_records(raw_df, ["source_file"]).distinct()
    file_sets = checkpoint(
        distinct_flights.groupBy(*FACT_COLUMNS)
        .agg(F.sort_array(F.collect_list("source_file")).alias("files"))
        .groupBy("files")
        .agg(F.count("*").alias("flights"))
    )
    file_totals = (
        file_sets.select(F.explode("files").alias("file_a"), "flights")
        .groupBy("file_a")
        .agg(F.sum("flights").alias("flights_a"))
    )
    file_pairs = _count_shared_flights(file_sets.filter("size(files) > 1"))
    overlap = F.col("shared_flights") / F.least("flights_a", "flights_b")
    return (
        file_pairs.join(file_totals, "file_a")
        .join(file_totals.toDF("file_b", "flights_b"), "file_b")
        .select(*file_pairs.columns, "flights_a", "flights_b", overlap.alias("overlap"))
    )


def cast_losses(raw_df: DataFrame) -> DataFrame:
    """Count the values with each of the ``CAST_OUTCOMES``, per file and cast column."""
    cast_columns = ["flightdate", *cleaning.NUMERIC_FACT_COLUMNS]
    unpivoted = raw_df.unpivot("source_file", cast_columns, "column_name", "text")
    column_name = F.col("column_name")
    text = F.col("text")
    integer_part = F.col("whole")
    has_fraction = F.col("has_fraction")
    unpivoted = unpivoted.withColumns(
        {
            "whole": text_values.parse_integer("text", "bigint"),
            "has_fraction": text.rlike(text_values.NON_ZERO_FRACTION),
        }
    )
    in_range = (
        F.when(column_name == "cancelled", ~has_fraction & integer_part.isin(0, 1))
        .when(column_name.isin(*ROUTE_KEY), True)
        .otherwise(integer_part.between(-(2**31), 2**31 - 1))
    )
    is_date = text_values.parse_date("text").isNotNull()
    is_number = text.rlike(text_values.PLAIN_DECIMAL)
    outcome = (
        F.when(text.isNull(), "missing")
        .when(
            column_name == "flightdate",
            F.when(is_date, "intact").otherwise("unreadable"),
        )
        .when(
            integer_part.isNull(),
            F.when(is_number, "out_of_range").otherwise("unreadable"),
        )
        .when(~in_range, "out_of_range")
        .when(has_fraction, "truncated")
        .otherwise("intact")
    )
    return (
        unpivoted.withColumn("outcome", outcome)
        .groupBy("source_file", "column_name")
        .agg(
            *(
                F.count_if(F.col("outcome") == label).alias(label)
                for label in CAST_OUTCOMES
            )
        )
    )


def corrected_columns(raw_df: DataFrame) -> DataFrame:
    """Count flights with an added, removed or changed value, per correcting file and fact column.

    Compares each flight's latest version with its earliest, after type conversion.
    """
    columns = [name for name in FACT_COLUMNS if name not in FLIGHT_KEY]
    version = F.struct("source_file", *columns)
    recency = F.struct(*RECENCY_COLUMNS)
    version_pairs = (
        flight_versions(raw_df)
        .filter(has_complete_key())
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.min_by(version, recency).alias("old"),
            F.max_by(version, recency).alias("new"),
        )
        .filter("old != new")
    )
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in columns
    )
    return (
        version_pairs.selectExpr(
            "new.source_file",
            f"stack({len(columns)}, {stack_args}) AS (column_name, was, now)",
        )
        .filter("was IS DISTINCT FROM now")
        .groupBy("source_file", "column_name")
        .agg(
            F.expr("count_if(was IS NULL) AS added"),
            F.expr("count_if(now IS NULL) AS removed"),
            F.expr("count_if(was != now) AS changed"),
        )
    )


def cause_attribution(raw_df: DataFrame) -> DataFrame:
    """Reconcile the sum of the five delay causes with the arrival delay, per file.

    The fact table stores only the causes, so ``unexplained`` minutes are missing from every
    analysis. Causes are required for arrivals 15 or more minutes late; cancelled flights never
    count as late.
    """
    arrival_delay = text_values.parse_integer("arrdelay").alias("arrdelay")
    flights = cleaning.convert_records(raw_df, ["source_file", arrival_delay])
    is_late = ~F.col("cancelled") & (F.col("arrdelay") >= LATE_ARRIVAL_MINUTES)
    residual = F.when(is_late, F.col("arrdelay") - total_delay())
    return flights.groupBy("source_file").agg(
        F.count(residual).alias("late_arrivals"),
        F.count_if(residual > 0).alias("under_explained"),
        F.count_if(residual < 0).alias("over_explained"),
        sum_or_zero(F.when(residual > 0, residual)).alias("unexplained_minutes"),
        F.count_if(residual.isNull() & (total_delay() > 0)).alias(
            "causes_without_delay"
        ),
    )


def arrival_progress(raw_df: DataFrame) -> DataFrame:
    """Return record count, maximum lag and cumulative share per flight month and delivery date."""
    record_dates = raw_df.select(
        text_values.parse_date("flightdate").alias("flightdate"),
        F.col("delivered_at").cast("date").alias("delivery_date"),
    ).filter("flightdate IS NOT NULL")
    daily_stats = record_dates.groupBy(
        F.trunc("flightdate", "month").alias("flight_month"), "delivery_date"
    ).agg(
        F.count("*").alias("records"),
        F.max(F.datediff("delivery_date", "flightdate")).alias("max_lag_days"),
    )
    window = Window.partitionBy("flight_month")
    running_total = F.sum("records").over(window.orderBy("delivery_date"))
    return daily_stats.withColumn(
        "arrived_share", running_total / F.sum("records").over(window)
    )


def _count_shared_flights(file_sets: DataFrame) -> DataFrame:
    """Sum ``flights`` per file pair, splitting large file sets into chunks for parallelism."""
    chunks = file_sets.withColumn(
        "start", F.expr(f"explode(sequence(1, size(files) - 1, {_FILES_PER_CHUNK}))")
    ).selectExpr("flights", "slice(files, start, size(files)) AS files")
    pair_count = F.expr(f"bigint(size(files)) * least(size(files), {_FILES_PER_CHUNK})")
    return (
        repartition_by_size(chunks, pair_count * _PAIR_BYTES)
        .selectExpr(
            "*", f"posexplode(slice(files, 1, {_FILES_PER_CHUNK})) AS (index, file_a)"
        )
        .withColumn("file_b", F.expr("explode(slice(files, index + 2, size(files)))"))
        .groupBy("file_a", "file_b")
        .agg(F.sum("flights").alias("shared_flights"))
    )
