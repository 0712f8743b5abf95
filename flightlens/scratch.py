"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flightlens.folders import Folder, escape_glob
from flightlens.session import default_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark otherwise keeps a finished job's shuffle files until the next full garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_shared_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Where the setting is missing, a session on one machine gets a temporary folder that lasts as
    long as the process. On a cluster it is an error, because no other machine would see it.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
            checkpoint_dir = configured_dir or _local_temp_folder(sc.master)
            sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate or other small result to truncate its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Use for results that grow with the input.

    Unlike a checkpoint, the copy is columnar and splittable, and has accurate size statistics. It
    is deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = Folder(spark, shared_folder(spark)).child_until_exit("result")
    return _write_through(spark, rows, f"{folder.uri}/rows")


@contextmanager
def temporary_copy(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the copy with ``spark`` and delete it on context exit."""
    with Folder(spark, shared_folder(spark)).temporary_child("rows") as folder:
        yield _write_through(spark, rows, folder.uri)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes the intermediate results of a multi-step job.

    A step's shuffle files are released as soon as its result is written. All results are deleted
    on context exit, so the job's final output must be materialized separately.
    """
    with (
        default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS),
        Folder(spark, shared_folder(spark)).temporary_child("steps") as folder,
    ):
        yield lambda rows: _write_through(
            spark, rows, f"{folder.uri}/{uuid.uuid4().hex}"
        )


def _local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="flightlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _write_through(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
