"""Test the CLI end to end, from input archives to report."""

import pytest

from flightlens.cli import main, get_named_queries
from tests.support import (
    make_archive_path,
    make_csv_text,
    make_flight,
    make_flights_df,
    make_raw_record,
    collect_sorted_rows,
    write_files,
    make_zip_bytes,
)


@pytest.fixture
def root(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("FACT_TABLE_PATH", str(tmp_path / "on_time_performance.parquet"))
    records = [
        make_raw_record(nasdelay=10),
        make_raw_record(nasdelay=10, tail_number="N1"),
        make_raw_record(nasdelay=40),
    ]
    archives = {
        make_archive_path("1"): make_zip_bytes({"a.csv": make_csv_text(*records)}),
        make_archive_path("2"): b"",
    }
    return write_files(tmp_path, archives)


def read_mean_nas_delays(spark, report_dir):
    nas_delay_df = spark.read.parquet(report_dir).filter("cause = 'NAS Delay'")
    return collect_sorted_rows(nas_delay_df, "group_key", "avg_delay")


def test_stage_load_compact_report(spark, root, capsys):
    main(["stage", root])
    assert "corrupt" in capsys.readouterr().out
    main(["load-staged", root])
    main(["report", "--output", f"{root}/before"])
    main(["compact", "--month", "2019-01"])
    main(["report", "--output", f"{root}/after"])
    main(["run", "delay_report", root, "--output", f"{root}/query"])
    assert read_mean_nas_delays(spark, f"{root}/before") == [(9, 20.0), (700, 20.0)]
    assert read_mean_nas_delays(spark, f"{root}/after") == [(9, 25.0), (700, 25.0)]
    assert read_mean_nas_delays(spark, f"{root}/query") == [(9, 25.0), (700, 25.0)]


def test_load_and_report_in_one_command(spark, root):
    main(["report", "--load", root, "--output", f"{root}/report"])
    assert read_mean_nas_delays(spark, f"{root}/report") == [(9, 25.0), (700, 25.0)]


def test_saved_model_scores_unseen_route(spark, root):
    main(["load-archives", root])
    main(["train", "air-time", f"{root}/model", "2020-01-01"])
    make_flights_df(
        spark, make_flight(originairportid=8, destairportid=9)
    ).write.parquet(f"{root}/planned")
    main(
        [
            "score",
            "air-time",
            f"{root}/model",
            f"{root}/planned",
            "--output",
            f"{root}/scored",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{root}/scored"), "predicted_airtime"
    ) == [(100.0,)]


def test_queries_are_listed_and_run_by_name(spark, sample_dir, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
    main(["run", "delay_cause_share", sample_dir])
    assert "lateaircraftdelay" in capsys.readouterr().out
