"""Readers for a data directory's input tables, stored as ``<name>.parquet`` (file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.folders import Folder, escape_glob
from flightlens.operators.distribution import (
    TASK_BYTES,
    core_count,
    underutilizes_cores,
    repartition_to_cores,
)
from flightlens.schemas import FACT_SCHEMA, INPUT_TABLES, MONTH_KEY
from flightlens.sinks.parquet_table import ParquetTable


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    schema = INPUT_TABLES[name]
    return (
        spark.read.schema(schema)
        .parquet(f"{escape_glob(data_dir)}/{name}.parquet")
        .to(schema)
    )


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed fact table from plain Parquet or a ``ParquetTable`` written by load jobs."""
    path = f"{data_dir}/on_time_performance.parquet"
    if ParquetTable.exists(spark, path):
        return ParquetTable(spark, path, FACT_SCHEMA, MONTH_KEY).read()
    return read_table(spark, data_dir, "on_time_performance")


def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw string records, repartitioned so that type conversion uses every core."""
    return repartition_to_cores(read_table(spark, data_dir, "flight_extracts"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, from_scratch: bool = False
) -> DataFrame:
    """Stream a table's existing and newly appended files with its declared schema.

    A backlog is processed in micro-batches of about one task per core, so a restart repeats little
    work. Compaction moves existing rows to new files, which a resumed stream would reprocess. A
    rewritten table can therefore only be streamed ``from_scratch``, with a new checkpoint.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = INPUT_TABLES[name]
    if escape_glob(data_dir) != str(data_dir):
        raise ValueError(
            f"A file stream repeats rows if its path looks like a glob: {data_dir}"
        )
    if not from_scratch and ParquetTable.was_rewritten(spark, path):
        raise ValueError(f"{name} has been rewritten; stream it from scratch")
    batch_bytes = spark.sparkContext.defaultParallelism * TASK_BYTES
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # The file source requires a directory or a glob; braces turn a single file path into a glob.
    is_folder = Folder(spark, path).is_folder()
    return reader.parquet(path if is_folder else f"{data_dir}/{{{name}.parquet}}").to(
        schema
    )


def stream_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw string records; the streaming equivalent of ``read_extracts``."""
    records = stream_table(spark, data_dir, "flight_extracts")
    needs_repartition = underutilizes_cores(
        read_table(spark, data_dir, "flight_extracts")
    )
    return records.repartition(core_count(records)) if needs_repartition else records
