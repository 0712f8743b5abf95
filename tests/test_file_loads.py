"""Test the ingestion jobs from landing directory to table. Corrupt files are synthetic."""

import hashlib
from pathlib import Path

from flightlens.plans import archive_load, exploration
from flightlens.plans.staged_load import (
    INCOMING_FILES_GLOB,
    FILE_STATUS_SCHEMA,
    load_staged_files,
)
from flightlens.schemas import DATASET_PREFIX, RAW_COLUMNS
from flightlens.sinks.catalog import scratch_namespace
from flightlens.sinks.parquet_table import ParquetTable
from tests.support import (
    make_csv_text,
    make_raw_record,
    collect_sorted_rows,
    stopping_at,
    collect_sorted_values,
    write_files,
    make_zip_bytes,
)

CSV_WITH_MISSING_COLUMN = make_csv_text(
    make_raw_record(distance=666), header=RAW_COLUMNS[1:]
)


def make_distances_csv(*distances):
    return make_csv_text(
        *(make_raw_record(distance=distance) for distance in distances)
    )


def test_status_table_appends_only_new_archives(spark, tmp_path):
    for name in ("input/a.zip", "input/a.zip", "input/b.zip"):
        root = write_files(tmp_path, {name: make_zip_bytes({"a.csv": make_csv_text()})})
        status_df = archive_load.record_archive_status(spark, root, f"{root}/status")
    assert collect_sorted_rows(status_df, "status", "records") == [("completed", 0)] * 2


def test_staging_avoids_name_collisions_and_is_idempotent_after_failure(
    spark, tmp_path
):
    files = {
        "input/a.zip": make_zip_bytes(
            {"x.csv": "1", "deep/x.csv": "2", "../../x.csv": "3"}
        ),
        "input/more/a.zip": make_zip_bytes({"x.csv": "4"}),
        f"input/{'é' * 120}.zip": make_zip_bytes({"x.csv": ""}),
        "input/bad.zip": b"PK",
    }
    root = write_files(tmp_path, files)
    args = (spark, root, f"{root}/staging", f"{root}/log", "input/**.zip")
    with stopping_at(ParquetTable, "append"):
        archive_load.stage_members(*args)
    archive_load.stage_members(*args)
    log_df = archive_load.stage_members(*args)

    staged_contents = sorted(
        file.read_text() for file in (tmp_path / "staging").iterdir()
    )
    assert staged_contents == ["", "1", "2", "3", "4"]
    assert collect_sorted_values(log_df, "status") == ["completed"] * 5 + ["error"]
    for target, digest in collect_sorted_rows(
        log_df.filter("status = 'completed'"), "target", "sha256"
    ):
        assert (
            hashlib.sha256(Path(target.removeprefix("file:")).read_bytes()).hexdigest()
            == digest
        )


def test_explore_moves_only_loaded_files_to_done(spark, tmp_path):
    loaded_file, late_file = (f"data/2019_01/{DATASET_PREFIX}_{i}.csv" for i in (1, 2))
    root = write_files(
        tmp_path,
        {
            loaded_file: make_csv_text(
                *[make_raw_record(cancelled=1, nasdelay="2.5")] * 2
            )
        },
    )
    pattern = exploration.month_pattern(2019, 1)
    table_name = f"{scratch_namespace(spark)}.flight_data"
    with stopping_at(exploration, "set_aside"):
        exploration.explore(spark, root, pattern, f"{root}/table", table_name)

    write_files(tmp_path, {late_file: make_distances_csv(1)})
    exploration.explore(spark, root, pattern, f"{root}/table", table_name)
    assert (
        collect_sorted_rows(spark.sql(f"SELECT cancelled, nasdelay FROM {table_name}"))
        == [(1.0, 2.5)] * 2
    )
    csv_paths = {str(file.relative_to(tmp_path)) for file in tmp_path.rglob("*.csv")}
    assert csv_paths == {f"done/{loaded_file}", late_file}
