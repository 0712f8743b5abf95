"""An incrementally updated summary table of delays per month and airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators.cleaning import clean_records
from flightlens.operators.distribution import broadcast_if_small
from flightlens.schemas import BIGINT, CAUSES, INT, STRING, schema_of
from flightlens.sinks.merging import merge
from flightlens.sinks.parquet_table import ParquetTable

_KEY_SCHEMA = schema_of(year=INT, month=INT, originairportid=BIGINT)
_TOTAL_COLUMNS = (
    "flights",
    *(f"{cause}_{suffix}" for cause in CAUSES for suffix in ("minutes", "reports")),
)
_RECEIPT_SCHEMA = schema_of(source_file=STRING)


class DelaySummary:
    """Stores sums and counts rather than means, so updates never rescan historical flights."""

    def __init__(self, spark: SparkSession, path: str):
        schema = schema_of(_KEY_SCHEMA, **dict.fromkeys(_TOTAL_COLUMNS, BIGINT))
        self.table = ParquetTable(spark, path, schema, ["year"])

    def start_from(self, history: DataFrame) -> None:
        """Initialize the summary from typed flights. Does nothing if it is already populated."""
        if self.table.is_new:
            self.table.replace(_summarise(history))

    def add_deliveries(self, raw: DataFrame) -> None:
        """Clean complete source files and merge them in, skipping files already processed."""
        source_files = raw.select("source_file").distinct()
        new_files = broadcast_if_small(
            source_files.join(
                self.table.receipts(_RECEIPT_SCHEMA), "source_file", "left_anti"
            )
        )
        if not new_files.isEmpty():
            flights = clean_records(raw.join(new_files, "source_file", "left_semi"))
            merge(self.table, _summarise(flights), _merge_summaries, new_files)

    def read(self) -> DataFrame:
        """Return the flight count and mean delay by cause for each year, month and origin."""
        means = [
            F.try_divide(f"{c}_minutes", f"{c}_reports").alias(f"avg{c}")
            for c in CAUSES
        ]
        return self.table.read().select(*_KEY_SCHEMA.names, "flights", *means)


def _summarise(flights: DataFrame) -> DataFrame:
    agg_exprs = [
        F.count("*"),
        *(agg_fn(cause) for cause in CAUSES for agg_fn in (F.sum, F.count)),
    ]
    return (
        flights.groupBy(*_KEY_SCHEMA.names)
        .agg(*agg_exprs)
        .toDF(*_KEY_SCHEMA.names, *_TOTAL_COLUMNS)
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*_KEY_SCHEMA.names).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
