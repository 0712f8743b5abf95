"""Convert raw string records to typed fact rows.

Deduplication compares source values before truncation or masking: ``12.0`` is a duplicate of
``12.00``, while ``12.2`` and ``12.7`` are distinct records that are both cast to 12.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.text_values import (
    canonical_number,
    encode_lossy_numbers,
    parse_integer,
)
from flightlens.operators.columns import cast_text_columns, nullify_where
from flightlens.operators.distribution import detect_hot_keys
from flightlens.schemas import (
    ACTUAL_COLUMNS,
    EXTRA_COLUMNS,
    NUMERIC_EXTRA_COLUMNS,
    FACT_SCHEMA,
    FACT_COLUMNS,
    SCHEDULED_FLIGHT_KEY,
    TRAFFIC_MEASURES,
)

NUMERIC_FACT_COLUMNS = tuple(
    c for c in FACT_COLUMNS if c not in ("flightdate", "operating_airline")
)

# Information lost when casting fact values. These and the cast columns form the deduplication key.
CAST_LOSS_COLUMNS = ("_flag_value", "_inexact_numbers")


def convert_records(
    raw_df: DataFrame, passthrough: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the ``passthrough`` columns followed by the typed fact columns, keeping duplicates.

    Numbers truncate toward zero, ``cancelled`` is true only for 1, and unparseable values become
    null. Actual times and delays are set to null for cancelled flights.
    """
    return mask_cancelled(cast_text_columns(raw_df, FACT_SCHEMA, passthrough))


def clean_records(
    raw_df: DataFrame,
    within: Sequence[str] = ("source_file",),
    also_compare: Sequence[Column] = (),
) -> DataFrame:
    """Convert records as in ``convert_records`` and deduplicate them within each file.

    ``within`` names the columns that identify the file; they come first in the result. The
    ``also_compare`` expressions extend the deduplication key. Supports streaming DataFrames.
    """
    return mask_cancelled(deduplicate_records(raw_df, within, also_compare))


def deduplicate_records(
    raw_df: DataFrame,
    within: Sequence[str] = ("source_file",),
    also_compare: Sequence[Column] = (),
) -> DataFrame:
    """Cast and deduplicate records as in ``clean_records``, without masking cancelled flights.

    Rows are deduplicated map-side and then shuffled on all columns, so neither a very large file
    nor a heavily duplicated record causes skew.
    """
    extra_cols = [
        expr.alias(f"_extra_{index}") for index, expr in enumerate(also_compare)
    ]
    deduped_df = to_comparable_records(raw_df, [*within, *extra_cols]).distinct()
    temp_cols = [
        name for name in deduped_df.columns if name not in (*within, *FACT_COLUMNS)
    ]
    return deduped_df.drop(*temp_cols)


def to_comparable_records(
    raw_df: DataFrame, passthrough: Sequence[Column | str]
) -> DataFrame:
    """Select ``passthrough``, the ``CAST_LOSS_COLUMNS`` and the typed, unmasked fact columns."""
    flag_col, inexact_col = CAST_LOSS_COLUMNS
    cast_loss_cols = [
        parse_integer("cancelled").alias(flag_col),
        encode_lossy_numbers(NUMERIC_FACT_COLUMNS).alias(inexact_col),
    ]
    return cast_text_columns(raw_df, FACT_SCHEMA, [*passthrough, *cast_loss_cols])


def normalized_extra_columns() -> list[Column]:
    """Return the non-fact raw columns for comparison, with numbers normalized and text as is."""
    return [
        (
            canonical_number(F.col(name)).alias(name)
            if name in NUMERIC_EXTRA_COLUMNS
            else F.col(name)
        )
        for name in EXTRA_COLUMNS
    ]


def mask_cancelled(flights: DataFrame) -> DataFrame:
    """Null out actual times and delays of cancelled flights, keeping wheel and scheduled times."""
    return nullify_where(flights, "cancelled", ACTUAL_COLUMNS)


def convert_traffic(traffic_df: DataFrame) -> DataFrame:
    """Truncate the traffic measures to integers; NaN, infinities and overflows become null."""
    return traffic_df.withColumns(
        {name: F.col(name).try_cast("int") for name in TRAFFIC_MEASURES}
    )


def count_copies(
    df: DataFrame, columns: Sequence[str], file_col: str = "source_file"
) -> DataFrame:
    """Count rows (``copies``) and distinct ``files`` for each combination of ``columns``."""
    return count_variants(df, columns, file_col).withColumnRenamed("variants", "files")


def count_variants(
    df: DataFrame, columns: Sequence[str], variant_col: str
) -> DataFrame:
    """Count rows (``copies``) and ``variants`` for each combination of ``columns``.

    Variants are the distinct non-null values of ``variant_col``. A distinct aggregation shuffles
    every distinct record twice, while a window sort needs one shuffle. Aggregation is therefore
    used only for hot keys, where it combines duplicates map-side and distributes the variants, or
    for all records if the files are heavily duplicated. The counts are exact either way.
    """
    key_cols = [name for name in SCHEDULED_FLIGHT_KEY if name in columns] or columns
    file_key_cols = [name for name in df.columns if name in (*key_cols, "source_file")]
    is_hot_key = detect_hot_keys(df, key_cols, record=file_key_cols)
    if is_hot_key is None:
        return _count_by_sorting(df, columns, variant_col)
    hot_counts = (
        df.filter(is_hot_key)
        .groupBy(*columns)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(variant_col).alias("variants"),
        )
    )
    return _count_by_sorting(df.filter(~is_hot_key), columns, variant_col).unionByName(
        hot_counts
    )


def _count_by_sorting(
    df: DataFrame, columns: Sequence[str], variant_col: str
) -> DataFrame:
    """Derive both counts from the row number and dense rank of each group's last row."""
    window = Window.partitionBy(*columns).orderBy(F.asc_nulls_first(variant_col))
    null_variants = F.first(variant_col).over(window).isNull().cast("bigint")
    ranked_df = df.select(
        *columns,
        F.row_number().over(window).cast("bigint").alias("copies"),
        (F.dense_rank().over(window) - null_variants).alias("variants"),
        F.lead(F.lit(False), default=True).over(window).alias("_is_last"),
    )
    return ranked_df.filter("_is_last").drop("_is_last")
