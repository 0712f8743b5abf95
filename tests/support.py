"""Test data builders and assertion helpers. All flight data is synthetic."""

from __future__ import annotations

import datetime
import io
import itertools
import math
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlens.schemas import (
    DOWNLOAD_PREFIX,
    EXTRACTS_SCHEMA,
    FACT_SCHEMA,
    INPUT_TABLES,
    RAW_COLUMNS,
)

DEFAULT_FLIGHT = {
    "flightdate": datetime.date(2019, 1, 15),
    "year": 2019,
    "month": 1,
    "dayofmonth": 15,
    "dayofweek": 2,
    "originairportid": 1,
    "destairportid": 2,
    "operating_airline": "AA",
    "crsdeptime": 900,
    "deptime": 905,
    "crsarrtime": 1100,
    "arrtime": 1105,
    "wheelsoff": 915,
    "wheelson": 1055,
    "cancelled": False,
    "crselapsedtime": 120,
    "actualelapsedtime": 120,
    "airtime": 100,
    "flights": 1,
    "distance": 700,
}


def make_flight(**overrides: object) -> dict:
    """Build a typed fact table row."""
    return dict.fromkeys(FACT_SCHEMA.names) | DEFAULT_FLIGHT | overrides


def make_raw_record(**overrides: object) -> dict:
    """Build a raw extract record, casting non-null raw column values to strings."""
    defaults = {"cancelled": "0.00", "marketing_airline_network": "AA"}
    row = make_flight(flight_number_marketing_airline=1) | defaults | overrides
    strings = {
        name: None if row.get(name) is None else str(row[name]) for name in RAW_COLUMNS
    }
    return (
        {"source_file": "a.csv", "delivered_at": datetime.datetime(2019, 2, 1)}
        | row
        | strings
    )


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_flights_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, FACT_SCHEMA, rows)


def add_line_numbers(rows: Iterable[Mapping]) -> list[dict]:
    return [{"line_no": line_no, **row} for line_no, row in enumerate(rows, start=2)]


def make_extracts_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, EXTRACTS_SCHEMA, add_line_numbers(rows))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every input table as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_csv_text(*records: Mapping, header: Sequence[str] = RAW_COLUMNS) -> str:
    def escape_field(value: str | None) -> str:
        if value and ("," in value or '"' in value):
            return '"' + value.replace('"', '""') + '"'
        return value or ""

    rows = [
        header,
        *([row.get(name.strip().lower()) for name in header] for row in records),
    ]
    return "".join(",".join(map(escape_field, row)) + "\n" for row in rows)


def make_zip_bytes(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_archive_path(suffix: str) -> str:
    return f"input/{DOWNLOAD_PREFIX}_{suffix}.zip"


def make_staging_path(suffix: str) -> str:
    return f"staging/{DOWNLOAD_PREFIX}_{suffix}.csv"


def write_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sort_rows(zip(*values))


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df.select(column))]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, float(f"{v:.8g}") if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    columns, expected_columns = (
        [(f.name, f.type) for f in t.schema] for t in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} != {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _is_close(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@contextmanager
def stopping_at(owner: object, method: str, after_calls: int = 0) -> Iterator[None]:
    """Inject a failure into ``method`` after ``after_calls`` calls and assert it is raised."""
    original = getattr(owner, method)
    call_counter = itertools.count()

    def call_or_fail(*args: object, **kwargs: object) -> object:
        if next(call_counter) >= after_calls:
            raise RuntimeError("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(owner, method, call_or_fail)
        yield
