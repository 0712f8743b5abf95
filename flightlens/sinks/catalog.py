"""Save results as catalog tables that can be queried with SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flightlens.folders import Folder, escape_glob
from flightlens.scratch import scratch_folder

_RECEIPTS_DIR = "_receipts/inputs"


def save_if_absent(
    df: DataFrame, table_name: str, path: str, receipts: DataFrame | None = None
) -> DataFrame:
    """Save ``df`` as a Parquet table at ``path`` unless the table exists, and return the table.

    Existing files at ``path`` are registered unchanged, so the table persists across sessions even
    without a metastore. ``receipts`` are committed atomically with the data.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table_name):
        folder = Folder(spark, path)
        if not folder.exists():
            with folder.create_atomically() as staging:
                df.write.parquet(staging.uri)
                if receipts is not None:
                    receipts.write.parquet(f"{staging.uri}/{_RECEIPTS_DIR}")
        spark.catalog.createTable(table_name, folder.uri, "parquet")
    return spark.table(table_name)


def saved_receipts(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the receipts saved with the table at ``path``, or return None if there are none."""
    folder = Folder(spark, f"{path}/{_RECEIPTS_DIR}")
    return spark.read.parquet(escape_glob(folder.uri)) if folder.exists() else None


def scratch_namespace(spark: SparkSession) -> str:
    """Create an empty catalog database in the shared folder and return its name."""
    database = f"flightlens_{uuid.uuid4().hex}"
    location = (
        scratch_folder(spark, "namespace").replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    return database
