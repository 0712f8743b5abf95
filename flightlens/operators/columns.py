"""Generic DataFrame projections and filters."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.functions.text_values import quote_identifier, typed_value


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    nulls = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}"
        for f in schema
    )
    return spark.range(1).selectExpr(*nulls).limit(0)


def trim_column_names(df: DataFrame) -> DataFrame:
    """Trim whitespace around column names. Raise ``ValueError`` if the trimmed names collide."""
    names = [name.strip() for name in df.columns]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"Column names collide after trimming: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, case-insensitively. Raise ``ValueError`` if any are missing."""
    name_map = {name.lower(): name for name in df.columns}
    missing = [name for name in columns if name.lower() not in name_map]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"{quote_identifier(name_map[c.lower()])} AS {quote_identifier(c)}"
            for c in columns
        )
    )


def cast_text_columns(
    df: DataFrame, schema: StructType, passthrough: Sequence[Column | str] = ()
) -> DataFrame:
    """Select ``passthrough``, followed by the string columns in ``schema`` cast to its types."""
    return df.select(*passthrough, *map(typed_value, schema))


def nullify_where(df: DataFrame, flag_col: str, columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` to null in rows where ``flag_col`` is true."""
    return df.withColumns(
        {
            name: F.expr(
                f"if({quote_identifier(flag_col)}, NULL, {quote_identifier(name)})"
            )
            for name in columns
        }
    )


def keep_any_filled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where at least one of ``columns`` is non-null. Supports predicate pushdown."""
    return df.filter(
        " OR ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
    )


def filter_all_not_null(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows with no nulls in ``columns`` (default: all). Supports predicate pushdown."""
    columns = df.columns if columns is None else columns
    return df.filter(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
        or "true"
    )


def add_missing_labels(
    summary_df: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Left join ``labels`` to the summary on ``label_col``, so missing labels get null values."""
    labels_df = summary_df.sparkSession.tvf.explode(F.lit(list(labels))).toDF(label_col)
    return labels_df.join(summary_df, label_col, "left")
