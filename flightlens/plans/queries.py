"""Query wrappers that run the load jobs on the tables in a data folder.

Each runs its job end to end against new tables under ``spark.checkpoint.dir`` and returns the
stored data. To persist a table across runs, call the underlying job with your own path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from flightlens.operators.cleaning import clean_records
from flightlens.operators.columns import cast_text_columns
from flightlens.operators.distribution import union_all
from flightlens.operators.repairs import impute_missing_values
from flightlens.plans import dimension_load
from flightlens.plans.current_flights import CurrentFlights
from flightlens.plans.delay_summary import DelaySummary
from flightlens.schemas import EXPLORATION_SCHEMA, FACT_SCHEMA, PRIMARY_KEYS
from flightlens.scratch import checkpoint, scratch_folder
from flightlens.sinks import catalog, csv_chunks
from flightlens.sinks.merging import append_new_rows
from flightlens.sinks.parquet_table import ParquetTable
from flightlens.sources.tables import read_extracts, read_flights, read_table


def load_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the geography table, keeping the current version of each state or country."""
    versions = read_table(spark, data_dir, "world_area_codes")
    return dimension_load.store_areas(versions, scratch_folder(spark, "areas"))


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airport table, keeping the current version of each airport."""
    versions = read_table(spark, data_dir, "master_coordinates")
    return dimension_load.store_airports(versions, scratch_folder(spark, "airports"))


def load_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the carrier table, flagging codes that still have multiple rows."""
    carriers = read_table(spark, data_dir, "carrier_decode")
    return dimension_load.store_carriers(carriers, scratch_folder(spark, "carriers"))


def load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load areas, airports and carriers, and return the row and distinct key counts of each."""
    dimensions = {
        "world_area_codes": load_area_codes(spark, data_dir),
        "master_coordinates": load_airports(spark, data_dir),
        "carrier_decode": load_carriers(spark, data_dir),
    }
    return union_all(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("stored_rows"),
            F.count_distinct(PRIMARY_KEYS[name]).alias("stored_keys"),
        )
        for name, table in dimensions.items()
    )


def load_carrier_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly passengers, freight and mail into the typed traffic table."""
    raw_traffic = read_table(spark, data_dir, "t_100_carrier")
    return dimension_load.store_traffic(
        raw_traffic, scratch_folder(spark, "traffic"), "initial"
    )


def save_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the exploration columns of the delivered records as a named table, and query it."""
    table_name = f"{catalog.scratch_namespace(spark)}.flight_data"
    typed_records = cast_text_columns(
        read_extracts(spark, data_dir), EXPLORATION_SCHEMA
    )
    return catalog.save_if_absent(
        typed_records, table_name, scratch_folder(spark, "flight-data")
    )


def repair_missing_flight_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the stored flights with missing values imputed from existing data."""
    imputed = impute_missing_values(read_flights(spark, data_dir))
    table = ParquetTable(
        spark, scratch_folder(spark, "repaired-flights"), imputed.schema
    )
    table.replace(imputed)
    return table.read()


def upsert_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into a current flights table, where corrections replace earlier records."""
    table = CurrentFlights(spark, scratch_folder(spark, "current-flights"))
    table.upsert(read_extracts(spark, data_dir))
    return table.read().drop("delivered_at")


def refresh_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly delay summary per airport, then merge in the deliveries incrementally."""
    summary = DelaySummary(spark, scratch_folder(spark, "delay-summary"))
    summary.start_from(read_flights(spark, data_dir))
    summary.add_deliveries(read_extracts(spark, data_dir))
    return summary.read()


def csv_chunked_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned flights as headerless CSV chunks for a bulk load, and read them back."""
    folder = scratch_folder(spark, "chunks")
    csv_chunks.write_chunks(_delivered_flights(spark, data_dir), folder)
    return csv_chunks.read_chunks(spark, folder, FACT_SCHEMA)


def _delivered_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(read_extracts(spark, data_dir)).drop("source_file")
