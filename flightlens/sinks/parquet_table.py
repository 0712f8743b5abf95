"""Plain Parquet tables with atomic commits.

Any Parquet reader sees only the current rows, because everything else is stored under paths
prefixed with ``_``::

    flights/year=2020/month=4/...      data files
    flights/_definition/table.json     schema and partition columns
    flights/_receipts/...              receipts: lineage records identifying the loaded inputs
    flights/_commits/7/replaced/...    files superseded by commit 7

Each write is a regular Spark write to a hidden staging folder. A single rename commits that folder,
and its files are then moved into place. If a job fails before the rename, the table is unchanged;
if it fails afterwards, the moves are completed the next time the table is opened. Rows are thus
always committed with their receipts, and nothing is ever deleted. The file system must support
atomic renames, as HDFS and hierarchical object stores do.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.folders import Folder, escape_glob
from flightlens.operators.columns import select_columns, empty_dataframe
from flightlens.session import limit_listing_parallelism, side_by_side

_LAYOUT_VERSION = 2
_WRITERS_PER_PARTITION = 8
_MAX_NAMED_PARTITIONS = 10_000
_COMMITS_PER_RECEIPT_FILE = 32

_COMMITS_DIR = "_commits"
_DEFINITION_DIR = "_definition"
_DEFINITION_FILE = "table.json"
_LOADS_DIR = "_loads"
_MANIFEST_FILE = "files.json"
_PUBLISHED_MARKER = "published"
_RECEIPTS_DIR = "_receipts"
_VISIBLE_GLOB = "[!_.]*"


class ConcurrentWriteError(RuntimeError):
    """Another writer has committed since the table was opened. Reopen the table and retry."""


class ParquetTable:
    """Create or open the table at ``path``, including tables written by external tools.

    ``history`` holds earlier rows that are stored externally. They are included in reads but never
    copied, so a table with history is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        history: DataFrame | None = None,
    ):
        self.spark = spark
        self.schema = schema.toNullable()
        self.partition_by = list(partition_by)
        self._history = history
        self._folder = Folder(spark, path)
        self._partitions = "".join(f"{column}=*/" for column in self.partition_by)
        self.uri = self._folder.uri
        self._define_or_check()
        self._last_commit = self._find_last_commit()
        if self._last_commit:
            self._publish()

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return Folder(spark, f"{path}/{_DEFINITION_DIR}").exists()

    @staticmethod
    def was_rewritten(spark: SparkSession, path: str) -> bool:
        """Return whether rows were overwritten, in which case new files may contain old rows."""
        return bool(
            Folder(spark, path).find(f"{_COMMITS_DIR}/*/replaced/{_VISIBLE_GLOB}")
        )

    @property
    def is_new(self) -> bool:
        """Whether the table has neither data files nor external history."""
        return self._history is None and not self._folder.find(_VISIBLE_GLOB)

    @property
    def size_bytes(self) -> int:
        """Total size of the table's data files, excluding external history."""
        return sum(
            self._folder.child(name).size_bytes()
            for name in self._folder.find(_VISIBLE_GLOB)
        )

    def read(self) -> DataFrame:
        """Read the current rows. Filters on partition columns enable partition pruning.

        As with any Parquet read, the result is only valid until its files are replaced.
        """
        with limit_listing_parallelism(self.spark):
            df = self.spark.read.schema(self.schema).parquet(escape_glob(self.uri))
        df = df.to(self.schema)
        return (
            df
            if self._history is None
            else df.unionByName(self._history.to(self.schema))
        )

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        files = self._manifest()["added"] if self._last_commit else []
        if not files:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.uri)
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*(escape_glob(f"{self.uri}/{f}") for f in files)).to(
                self.schema
            )

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in ``rows``.

        Up to ``_MAX_NAMED_PARTITIONS``, an IN filter prunes the other partitions. Above that
        limit, a semi-join is used instead.
        """
        if not self.partition_by:
            return self.read()
        partition_key = F.to_json(F.struct(*self.partition_by))
        partitions_df = rows.select(partition_key.alias("_partition")).distinct()
        keys = [key for (key,) in partitions_df.take(_MAX_NAMED_PARTITIONS + 1)]
        if len(keys) > _MAX_NAMED_PARTITIONS:
            return self.read().join(
                partitions_df, partition_key == F.col("_partition"), "left_semi"
            )
        return self.read().filter(partition_key.isin(keys))

    def receipts(self, schema: StructType) -> DataFrame:
        """Read all receipts of one type, identified by the first column name in ``schema``."""
        folder = self._folder.child(f"{_RECEIPTS_DIR}/{schema.names[0]}")
        if not folder.exists():
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(escape_glob(folder.uri))

    def append(self, rows: DataFrame, *receipts: DataFrame) -> None:
        """Append rows along with ``receipts`` for their inputs, one DataFrame per receipt type."""
        if (self._last_commit + 1) % _COMMITS_PER_RECEIPT_FILE:
            self._commit(rows, receipts)
        else:
            compacted_receipts = [
                df.unionByName(self.receipts(df.schema)) for df in receipts
            ]
            self._commit(rows, compacted_receipts, replace_receipts=True)

    def append_with_summary(self, rows: DataFrame, summary_df: DataFrame) -> None:
        """Append rows and write ``summary_df``, replacing all receipts of the same type."""
        self._commit(rows, [summary_df], replace_receipts=True)

    def append_once(self, rows: DataFrame, load_id: str) -> None:
        """Append rows idempotently, skipping the write if ``load_id`` is already committed."""
        marker = f"{_LOADS_DIR}/{hashlib.sha256(load_id.encode()).hexdigest()}"
        if not self._folder.child(marker).exists():
            self._commit(rows, marker=marker)

    def replace(self, rows: DataFrame, *receipts: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if unpartitioned."""
        if self._history is not None:
            raise ValueError(
                f"The history of {self.uri} is kept elsewhere and cannot be replaced"
            )
        self._commit(rows, receipts, replace_rows=True)

    def superseded_folders(self) -> list[str]:
        """List folders of replaced files, which are no longer read and can safely be vacuumed."""
        return [
            f"{self.uri}/{name}"
            for name in self._folder.find(f"{_COMMITS_DIR}/*/replaced")
        ]

    def _define_or_check(self) -> None:
        schema_str = self.schema.simpleString()
        expected = {
            "layout": _LAYOUT_VERSION,
            "schema": schema_str,
            "partition_by": self.partition_by,
        }
        definition_dir = self._folder.child(_DEFINITION_DIR)
        if not definition_dir.exists():
            if self._folder.find(_VISIBLE_GLOB):
                self._check_foreign_files()
            with suppress(
                FileExistsError
            ), definition_dir.create_atomically() as staging:
                staging.write_text(_DEFINITION_FILE, json.dumps(expected))
        actual = json.loads(definition_dir.read_text(_DEFINITION_FILE))
        if actual != expected:
            raise ValueError(f"{self.uri} is defined as {actual}, not as {expected}")

    def _check_foreign_files(self) -> None:
        """Validate externally written files against the table's partition layout and schema."""
        pattern = ""
        for column in self.partition_by:
            names = self._folder.find(pattern + _VISIBLE_GLOB)
            if not all(
                name.rpartition("/")[2].startswith(f"{column}=") for name in names
            ):
                raise ValueError(
                    f"{self.uri} holds other files than folders by {column}"
                )
            pattern += f"{column}=*/"
        actual = (
            self.spark.read.option("mergeSchema", True)
            .parquet(escape_glob(self.uri))
            .schema
        )
        actual, expected = (
            {f.name.lower(): f.dataType for f in s if f.name not in self.partition_by}
            for s in (actual, self.schema)
        )
        if mismatches := sorted(
            {name for name, _ in actual.items() ^ expected.items()}
        ):
            raise ValueError(
                f"{self.uri} does not fit the table in: {', '.join(mismatches)}"
            )

    def _commit(
        self,
        rows: DataFrame,
        receipts: Sequence[DataFrame] = (),
        marker: str | None = None,
        replace_rows: bool = False,
        replace_receipts: bool = False,
    ) -> None:
        receipts_by_dir = {f"{_RECEIPTS_DIR}/{df.columns[0]}": df for df in receipts}
        try:
            with self._commit_folder(
                self._last_commit + 1
            ).create_atomically() as staging:
                with side_by_side(self.spark) as submit:
                    futures = [submit(self._write_rows, rows, f"{staging.uri}/rows")]
                    for name, df in receipts_by_dir.items():
                        writer = df.hint("rebalance").write
                        futures.append(
                            submit(writer.parquet, f"{staging.uri}/notes/{name}")
                        )
                for future in futures:
                    future.result()
                if marker:
                    staging.write_text(f"notes/{marker}")

                added = staging.child("rows").find(self._partitions + _VISIBLE_GLOB)
                overwrite_dirs = {
                    f"{name}/" for name in receipts_by_dir if replace_receipts
                }
                overwrite_dirs |= {
                    name[: name.rfind("/") + 1] for name in added if replace_rows
                }
                patterns = [
                    escape_glob(folder) + _VISIBLE_GLOB for folder in overwrite_dirs
                ]
                replaced = [
                    name for pattern in patterns for name in self._folder.find(pattern)
                ]
                staging.write_text(
                    _MANIFEST_FILE, json.dumps({"added": added, "replaced": replaced})
                )
        except FileExistsError as error:
            raise ConcurrentWriteError(self.uri) from error
        self._last_commit += 1
        self._publish()

    def _write_rows(self, rows: DataFrame, path: str) -> None:
        rows = select_columns(rows, self.schema.names).to(self.schema)
        if self.partition_by:
            # Rebalance by partition to avoid small files. Salting spreads a skewed partition across
            # several writers, and AQE splits anything that is still too large for one task.
            salted_df = rows.withColumn(
                "_salt", F.spark_partition_id() % _WRITERS_PER_PARTITION
            )
            rows = salted_df.hint("rebalance", *self.partition_by, "_salt").drop(
                "_salt"
            )
        rows.write.partitionBy(self.partition_by).parquet(path)

    def _publish(self) -> None:
        """Move the latest commit's files into place. Safe to rerun after a partial publish."""
        commit_dir = self._commit_folder(self._last_commit)
        if commit_dir.child(_PUBLISHED_MARKER).exists():
            return
        for name in self._manifest()["replaced"]:
            self._folder.child(name).move_into(commit_dir.child(f"replaced/{name}"))
        commit_dir.child("rows").move_into(self._folder)
        commit_dir.child("notes").move_into(self._folder)
        commit_dir.child(_PUBLISHED_MARKER).create()

    def _manifest(self) -> dict[str, list[str]]:
        return json.loads(
            self._commit_folder(self._last_commit).read_text(_MANIFEST_FILE)
        )

    def _commit_folder(self, version: int) -> Folder:
        return self._folder.child(f"{_COMMITS_DIR}/{version}")

    def _find_last_commit(self) -> int:
        """Find the latest commit by exponential search, relying on consecutive commit numbers."""
        latest, step = 0, 1
        while self._commit_folder(latest + step).exists():
            latest, step = latest + step, step * 2
        while step := step // 2:
            latest += step * self._commit_folder(latest + step).exists()
        return latest
