"""Structural checks on CSV files: headers, column types and field counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions import csv_text, text_values
from flightlens.schemas import FACT_COLUMNS
from flightlens.scratch import materialize

# Candidate types from narrowest to widest, each with its bit in the compatibility mask.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def header_layouts(
    headers: DataFrame, required: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Group files (``path``, ``modified_at``, ``header``) by their header's column names.

    Reports each layout's earliest file and any missing or duplicate required columns.
    """
    keys = F.col("keys")
    layouts = headers.groupBy(
        F.array_remove(csv_text.parse_column_keys(F.col("header")), "").alias("keys")
    ).agg(
        F.count("*").alias("files"),
        F.min(F.struct("modified_at", "path")).alias("first"),
    )
    # Column names may contain commas, so different lists can produce the same layout string.
    layouts = layouts.groupBy(F.array_join(keys, ",").alias("layout")).agg(
        F.sum("files").alias("files"),
        F.min("first").path.alias("first_file"),
        F.min_by(keys, "first").alias("keys"),
    )
    return layouts.select(
        "layout",
        "files",
        "first_file",
        F.array_join(csv_text.find_missing_columns(keys, required), ",").alias(
            "missing_columns"
        ),
        F.array_join(csv_text.find_duplicate_columns(keys, required), ",").alias(
            "repeated_columns"
        ),
        csv_text.has_each_column_once(keys, required).alias("loadable"),
    )


def inferred_types(blocks: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and column.

    Handles all files in one job, whereas Spark's schema inference would need one job per file.
    """
    # Append an empty line, which adds no values, so header-only files still report their columns.
    records = blocks.select(
        "file_path",
        csv_text.parse_header_names(F.col("header")).alias("names"),
        F.array_append("lines", "").alias("lines"),
    ).select("file_path", "names", F.explode_outer("lines").alias("line"))
    values = (
        records.withColumn("fields", csv_text.split_fields(F.col("line")))
        .select(
            "file_path", "fields", F.posexplode_outer("names").alias("position", "name")
        )
        .filter("position IS NOT NULL")
        .withColumn("value", F.nullif(F.get("fields", "position"), F.lit("")))
    )
    column_stats = values.groupBy("file_path", "position", "name").agg(
        F.bit_and(_compatible_type_mask(F.col("value"))).alias("fitting"),
        F.count("value").alias("filled_values"),
    )
    candidate_types = [
        F.when(F.col("fitting").bitwiseAND(bit) > 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    return column_stats.select(
        "file_path",
        (F.col("position") + 1).alias("column_no"),
        F.nullif("name", F.lit("")).alias("column_name"),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        "filled_values",
    )


def ragged_records(blocks: DataFrame) -> DataFrame:
    """Return records whose field count differs from the header's, with their line numbers.

    The text is scanned once. Only per-block line counts go through the line-numbering window.
    """

    def count_fields(line: Column) -> Column:
        return F.size(csv_text.split_fields(line))

    def describe_line(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("index"), count_fields(line).alias("fields"), line.alias("text")
        )

    def is_ragged(record: Column) -> Column:
        return (record.text != "") & (record.fields != F.col("header_fields"))

    block_key = ["file_path", "block_no"]
    checked_blocks = materialize(
        blocks.withColumn("header_fields", count_fields(F.col("header"))).select(
            *block_key,
            "header_fields",
            F.size("lines").alias("line_count"),
            F.filter(F.transform("lines", describe_line), is_ragged).alias("ragged"),
        )
    )
    running_total = F.sum("line_count").over(
        Window.partitionBy("file_path").orderBy("block_no")
    )
    offsets = checked_blocks.select(
        *block_key, (running_total - F.col("line_count") + 1).alias("first_line")
    )
    return (
        checked_blocks.select(*block_key, "header_fields", F.inline("ragged"))
        .join(offsets, block_key)
        .selectExpr(
            "file_path",
            "first_line + index AS line_no",
            "header_fields",
            "fields AS record_fields",
            "text AS line_text",
        )
    )


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types compatible with a value, or null if the value is null."""

    def bit_if_castable(dtype: str) -> Column:
        return F.when(value.try_cast(dtype).isNotNull(), _TYPE_BITS[dtype]).otherwise(0)

    double_bit = _TYPE_BITS["double"]
    integer_mask = bit_if_castable("int") + bit_if_castable("bigint") + double_bit
    return (
        F.when(value.rlike(text_values.PLAIN_INTEGER), integer_mask)
        .when(value.rlike(text_values.PLAIN_DECIMAL), double_bit)
        .when(value.rlike(text_values.ISO_DATE), bit_if_castable("date"))
        .when(value.isNotNull(), 0)
    )
