"""Parse CSV lines into records, resolving columns from each file's own header.

Spark's CSV source applies one column order to every file in a scan, which misaligns values when
headers differ. This module parses each line positionally with Spark's CSV parser and looks up the
requested columns' positions in the file's header. Any number of layouts can thus be read in one
pass, with no extra cost for ragged lines.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions import csv_text
from flightlens.functions.text_values import quote_identifier

# Maps each output array column to a predicate that selects its fields by header name.
FieldGroups = Mapping[str, Callable[[Column], Column]]


def with_layout(
    files_df: DataFrame, columns: Sequence[str], groups: FieldGroups | None = None
) -> DataFrame:
    """Replace ``header`` with a ``layout`` struct of its ``width`` and column and group positions.

    Column matching ignores case and surrounding spaces. Positions are 1-based, and null for
    missing or duplicate column names.
    """
    keys = F.col("keys")

    def find_position(name: Column) -> Column:
        is_unique = csv_text.count_occurrences(keys, name) == 1
        return F.when(is_unique, F.array_position(keys, name)).cast("int")

    def find_group_positions(predicate: Callable[[Column], Column]) -> Column:
        return F.array_compact(
            F.transform(keys, lambda key, i: F.when(predicate(key), i + 1))
        )

    layout = F.struct(
        F.size(keys).alias("width"),
        F.transform(csv_text.column_name_array(columns), find_position).alias(
            "columns"
        ),
        *(
            find_group_positions(predicate).alias(name)
            for name, predicate in (groups or {}).items()
        ),
    )
    keyed_df = files_df.withColumn("keys", csv_text.parse_column_keys(F.col("header")))
    return keyed_df.withColumn("layout", layout).drop("keys", "header")


def parse_records(
    lines_df: DataFrame,
    max_width: int,
    metadata_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Parse each non-empty ``line`` into ``columns`` and field groups, keeping ``metadata_cols``.

    ``max_width`` is the field count of the widest layout. Values are not trimmed. Empty and missing
    fields become null; extra fields are dropped.
    """
    field_names = [f"field_{position}" for position in range(max_width + 1)]
    # Prepend an empty field to make positions 1-based and to stop the parser from treating the
    # line's first character as a byte-order mark.
    line = F.concat(F.lit(","), "line")
    options = {"escape": '"', "maxColumns": str(max(2 * max_width, 20_480))}
    parsed = F.from_csv(
        line, ", ".join(f"{name} string" for name in field_names), options
    )
    # The parser reserves NUL and U+FFFF, so fall back to a regex for lines containing either.
    has_reserved_char = F.col("line").contains("\x00") | F.col("line").contains(
        "\uffff"
    )
    fields = F.when(has_reserved_char, csv_text.parse_field_values(line)).otherwise(
        F.array(*field_names)
    )

    # The inline generator ensures each line is parsed once, however many filters use its fields.
    parsed_df = lines_df.filter("line != ''").select("*", F.inline(F.array(parsed)))
    group_names = lines_df.schema["layout"].dataType.names[2:]
    return parsed_df.select(
        *metadata_cols, "layout", fields.alias("fields")
    ).selectExpr(
        *metadata_cols,
        *(
            f"get(fields, layout.columns[{i}]) AS {quote_identifier(name)}"
            for i, name in enumerate(columns)
        ),
        *(
            f"transform(layout.{name}, place -> get(fields, place)) AS {name}"
            for name in group_names
        ),
    )
