"""Checks for primary and foreign key constraints, which Parquet tables cannot enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.distribution import union_all
from flightlens.schemas import FOREIGN_KEYS, PRIMARY_KEYS, ForeignKey


def primary_key_violations(
    tables: Mapping[str, DataFrame], primary_keys: Mapping[str, str] = PRIMARY_KEYS
) -> DataFrame:
    """Return null or duplicate primary keys with their total and distinct row counts."""

    def find_violations(name: str, key: str) -> DataFrame:
        table = tables[name]
        return (
            table.groupBy(*table.columns)
            .agg(F.count("*").alias("_copies"))
            .groupBy(
                F.lit(name).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
            )
            .agg(
                F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
            )
            .filter("key_value IS NULL OR row_count > 1")
        )

    return union_all(find_violations(name, key) for name, key in primary_keys.items())


def foreign_key_violations(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
    primary_keys: Mapping[str, str] = PRIMARY_KEYS,
) -> DataFrame:
    """Return non-null foreign key values that have no parent row, with their row counts.

    Values are aggregated before the anti join, so each is looked up only once.
    """

    def count_child_keys(key: ForeignKey) -> DataFrame:
        counts = (
            tables[key.table]
            .filter(F.col(key.column).isNotNull())
            .groupBy(key.column)
            .count()
        )
        return counts.select(
            F.lit(key.table).alias("table_name"),
            F.lit(key.column).alias("column_name"),
            F.col(key.column).cast("string").alias("missing_value"),
            F.col("count").alias("row_count"),
            F.lit(key.parent).alias("parent"),
        )

    def get_parent_keys(name: str) -> DataFrame:
        value = F.col(primary_keys[name]).cast("string").alias("missing_value")
        return tables[name].select(F.lit(name).alias("parent"), value)

    child_keys = union_all(map(count_child_keys, foreign_keys))
    parent_keys = union_all(
        map(get_parent_keys, sorted({key.parent for key in foreign_keys}))
    ).distinct()
    return child_keys.join(parent_keys, parent_keys.columns, "left_anti").select(
        *child_keys.columns[:-1]
    )
