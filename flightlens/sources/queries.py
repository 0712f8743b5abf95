"""Predefined file listing queries over the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightlens.sources.listing import list_stored_files, build_manifest
from flightlens.sources.tables import read_table


def file_manifest(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "**",
    extensions: Sequence[str] = ("csv",),
) -> DataFrame:
    """Return name, size and modification time of files in the landing zone (CSV by default)."""
    landed_files = read_table(spark, data_dir, "landed_files")
    return build_manifest(list_stored_files(landed_files, pattern), extensions)
