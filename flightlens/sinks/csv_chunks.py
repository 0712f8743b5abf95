"""Export headerless CSV chunks that bulk loaders can ingest in parallel."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightlens.folders import Folder, escape_glob
from flightlens.sources.listing import list_files, build_manifest

MAX_CHUNK_ROWS = 100_000
CHUNKS_PER_CORE = 2

# Standard CSV: quotes are escaped by doubling, and surrounding whitespace is preserved.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_chunks(
    df: DataFrame, path: str, chunks: int | None = None, max_rows: int = MAX_CHUNK_ROWS
) -> DataFrame:
    """Overwrite ``path`` with CSV files of at most ``max_rows`` rows and return their manifest.

    Rows are spread evenly over ``chunks`` partitions, by default two per core. Nulls are written as
    empty fields and empty strings as ``""``. Existing output stays in place until the export is
    complete, and is then moved to a sibling directory prefixed with ``_replaced``.
    """
    spark = df.sparkSession
    chunks = chunks or CHUNKS_PER_CORE * spark.sparkContext.defaultParallelism
    folder = Folder(spark, path)
    with folder.create_atomically() as staging:
        writer = df.repartition(chunks).write.options(
            maxRecordsPerFile=max_rows, **_DIALECT
        )
        writer.csv(staging.uri)
        if folder.exists():
            folder.rename(
                f"_replaced-{folder.uri.rpartition('/')[2]}-{uuid.uuid4().hex}"
            )
    return build_manifest(list_files(spark, path, "*"))


def read_chunks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export losslessly, preserving embedded newlines and nulls versus empty strings."""
    # With the default nullValue (an empty string), Spark would read a quoted empty field as null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        multiLine=True, mode="FAILFAST", **_DIALECT
    )
    return reader.csv(escape_glob(path), nullValue=null_sentinel)
