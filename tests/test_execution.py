"""Test the optimizations that keep jobs fast at scale: pruning, few shuffles and skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from flightlens import scratch
from flightlens.analytics import queries as analytics
from flightlens.analytics.aircraft import find_delay_propagation_chains
from flightlens.folders import Folder
from flightlens.operators import distribution
from flightlens.operators.cleaning import clean_records, count_copies
from flightlens.operators.ordering import with_running_total
from flightlens.quality.deliveries import reconcile
from flightlens.schemas import CAUSES, RAW_COLUMNS
from flightlens.sources.tables import read_table
from tests.support import make_extracts_df, make_raw_record, collect_sorted_values


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_delay_report_scans_once_with_column_pruning_and_pushdown(
    spark, sample_dir, plan_of
):
    plan = plan_of(analytics.delay_report(spark, sample_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == {
        "deptime",
        "distance",
        "cancelled",
        *CAUSES,
    }
    assert "PushedFilters: [Or(" in plan
    assert count_nodes(plan, "Exchange") == 1


def test_cleaning_shuffles_once_without_python_udfs(spark, sample_dir, plan_of):
    plan = plan_of(clean_records(read_table(spark, sample_dir, "flight_extracts")))
    assert count_nodes(plan, "Exchange") == 1
    assert "Python" not in plan and "remarks" not in plan


def test_count_copies_shuffles_once(spark, sample_dir, plan_of):
    plan = plan_of(
        count_copies(read_table(spark, sample_dir, "flight_extracts"), RAW_COLUMNS)
    )
    assert count_nodes(plan, "Exchange") == 1 and count_nodes(plan, "Scan") == 1


def test_reconcile_shuffles_records_once_then_only_aggregates(
    spark, sample_dir, plan_of
):
    plan = plan_of(reconcile(read_table(spark, sample_dir, "flight_extracts")))
    assert count_nodes(plan, "Exchange") == 2 and count_nodes(plan, "Scan") == 1
    assert re.search(r"hashpartitioning\(source_file#\d+, \d+\)", plan)


@pytest.mark.parametrize("copies", [100, 400])
def test_hot_key_is_partially_aggregated_before_shuffle(spark, plan_of, copies):
    raw_df = make_extracts_df(
        spark,
        *(
            make_raw_record(crsdeptime=min(dep_time, 400))
            for dep_time in range(400 + copies)
        ),
    )
    plan = plan_of(count_copies(raw_df, RAW_COLUMNS))
    assert "partial_count" in plan and count_nodes(plan, "Window") == 1


def test_duplicate_heavy_files_are_partially_aggregated_before_shuffle(spark, plan_of):
    raw_df = make_extracts_df(
        spark, *(make_raw_record(crsdeptime=line // 2) for line in range(800))
    )
    reconciliation_df = reconcile(raw_df)
    copy_counts_df = count_copies(raw_df, RAW_COLUMNS)
    assert "Window" not in plan_of(reconciliation_df) + plan_of(copy_counts_df)
    assert (
        collect_sorted_values(reconciliation_df, "raw_repeats") == [400]
        and collect_sorted_values(copy_counts_df, "copies") == [2] * 400
    )


@pytest.mark.parametrize("frequent", ["-1", "NULL"])
def test_detects_hot_keys(spark, frequent):
    df = spark.range(5000).selectExpr("id", f"if(id < 1000, {frequent}, id) AS key")
    is_hot_key = distribution.detect_hot_keys(df, ["key"])
    assert df.filter(is_hot_key).filter("id < 1000").count() == 1000
    assert df.filter(~is_hot_key).count() > 3800
    assert distribution.detect_hot_keys(df, ["id"]) is None
    assert distribution.detect_hot_keys(df.limit(0), ["key"]) is None


def test_delay_chains_shuffle_twice_and_prune_unused_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        find_delay_propagation_chains(read_table(spark, sample_dir, "flight_extracts"))
    )
    assert count_nodes(plan, "Exchange") == 2 and count_nodes(plan, "Sort") == 3
    assert "crsarrtime" not in plan


def test_skewed_aircraft_day_applies_group_limit_before_shuffle(spark, plan_of):
    tail_numbers = (f"N{min(i, 400)}" for i in range(500))
    plan = plan_of(
        find_delay_propagation_chains(
            make_extracts_df(
                spark, *(make_raw_record(tail_number=t) for t in tail_numbers)
            )
        )
    )
    assert re.search(r"Arguments: \[flightdate.*, 1, Partial", plan)
    assert re.search(r"Arguments: \[tail_number.*, 1, Partial", plan)


def test_worst_routes_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    assert (
        count_nodes(
            plan_of(analytics.worst_routes(spark, sample_dir)), "WindowGroupLimit"
        )
        == 2
    )


def test_running_totals_carry_across_range_buckets(spark):
    df = spark.range(1000).selectExpr(
        "id", "int(if(id < 999, (id - 500) * 9000, NULL)) AS at"
    )
    totals_df = with_running_total(df, [], F.col("at"), F.lit(2))
    assert (
        totals_df.filter("running_total = 2 * (id + 1) AND group_total = 2000").count()
        == 1000
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    with scratch.temporary_copy(spark, spark.range(3)) as temp_df:
        files = temp_df.inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_repartition_by_size_balances_partitions(spark):
    df = spark.range(13).selectExpr("id", "if(id < 3, 20000000, 2000000) AS size_bytes")
    partition_sizes_df = (
        distribution.repartition_by_size(df)
        .groupBy(F.spark_partition_id())
        .sum("size_bytes")
    )
    assert (
        collect_sorted_values(partition_sizes_df, "sum(size_bytes)") == [20_000_000] * 4
    )


def test_intermediate_files_are_deleted_on_exit(spark):
    with scratch.intermediates(spark) as materialize:
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert not Folder(spark, file).exists()
