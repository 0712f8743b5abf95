"""Streaming data quality gates: deduplication and referential integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.operators.cleaning import convert_records
from flightlens.operators.dimensions import flag_unknown, known_keys
from flightlens.schemas import BIGINT, BOOLEAN, FACT_SCHEMA, STRING, schema_of
from flightlens.sinks.merging import find_rows_not_in_table
from flightlens.sinks.parquet_table import ParquetTable
from flightlens.streaming.runner import StreamRun

UNKNOWN_KEY_FLAGS = ("unknown_origin", "unknown_dest", "unknown_airline")

_RECORD_KEY_SCHEMA = schema_of(source_file=STRING, line_no=BIGINT)
_VALIDATED_SCHEMA = schema_of(
    _RECORD_KEY_SCHEMA,
    FACT_SCHEMA,
    **dict.fromkeys(UNKNOWN_KEY_FLAGS, BOOLEAN),
    verdict=STRING,
)


def append_deduplicated_flights(
    records: DataFrame, table: ParquetTable, run_config: StreamRun
) -> StreamingQuery:
    """Convert a stream of raw records to flights and append them, deduplicating across files.

    Each micro-batch is checked against the target table, using only the rows that could match.
    Duplicates are therefore detected however late they arrive, without a state store.
    """
    flights = convert_records(records)
    return run_config.for_each_batch(
        flights, lambda batch_df: table.append(find_rows_not_in_table(table, batch_df))
    )


def quarantine_unknown_keys(
    records: DataFrame,
    airports: DataFrame,
    carriers: DataFrame,
    path: str,
    run_config: StreamRun,
) -> StreamingQuery:
    """Convert a stream of raw records and write each as either accepted or quarantined.

    A record is quarantined if it references an airport or carrier missing from the dimension tables
    when the job started. Both outputs are partitions of one file sink, so they commit atomically.
    """
    airport_ids = known_keys(airports, "airportid")
    lookups = [
        ("originairportid", airport_ids),
        ("destairportid", airport_ids),
        ("operating_airline", known_keys(carriers, "uniquecarrier")),
    ]
    flights = convert_records(records, _RECORD_KEY_SCHEMA.names)
    flagged_df = flag_unknown(flights, dict(zip(UNKNOWN_KEY_FLAGS, lookups)))
    verdict = F.when(F.greatest(*UNKNOWN_KEY_FLAGS), "quarantine").otherwise("accepted")
    writer = flagged_df.withColumn("verdict", verdict).writeStream.partitionBy(
        "verdict"
    )
    return run_config.start(
        records.sparkSession, writer.format("parquet").option("path", path)
    )


def read_accepted_and_quarantined(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted and quarantined rows written by ``quarantine_unknown_keys``."""
    validated_df = spark.read.schema(_VALIDATED_SCHEMA).parquet(path)
    return (
        validated_df.filter("verdict = 'accepted'").drop("verdict", *UNKNOWN_KEY_FLAGS),
        validated_df.filter("verdict = 'quarantine'").drop("verdict"),
    )
