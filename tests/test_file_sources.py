"""Tests for file listing and the CSV and ZIP readers. Corrupt inputs are synthetic."""

import csv
import io
import itertools
import os
import random
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from flightlens.functions.paths import glob_to_regex
from flightlens.quality import layouts
from flightlens.quality.queries import (
    csv_scan_infer,
    header_drift_report,
    ragged_record_report,
)
from flightlens.scratch import checkpoint
from flightlens.sources import archives, csv_files, file_tasks
from flightlens.sources.listing import list_files, build_manifest
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    setting,
    collect_sorted_values,
    write_files,
    make_zip_bytes,
)

FIELD_STRINGS = [
    "".join(characters)
    for length in range(5)
    for characters in itertools.product(
        [*'a ,"\\é\r\0\N{BYTE ORDER MARK}', "NA"], repeat=length
    )
]


@pytest.mark.parametrize(
    ("pattern", "path", "matches"),
    [
        ("data/*/*.csv", "data/x/a.csv", True),
        ("data/*/*.csv", "data/x/y/a.csv", False),
        ("*.csv", "a.CSV", False),
        ("*.csv", "a.csv\n", False),
        ("a [1]?.csv", "a [1]x.csv", True),
        ("**/*.csv", "a.csv", True),
        ("**.csv", "x/y/a.csv", True),
    ],
)
def test_glob_to_regex(pattern, path, matches):
    assert bool(re.match(glob_to_regex(pattern), path)) is matches


def test_manifest_includes_empty_and_hidden_files(spark, tmp_path):
    names = ["in/a.b.csv", "in/_x: 1%.csv", "in/x.CSV", "in/csv", "in/deep/y.txt"]
    root = write_files(tmp_path, dict.fromkeys(names, "é") | {"in/empty.csv": ""})
    os.utime(tmp_path / "in/a.b.csv", (0, 86_400 + 119))
    manifest_df = build_manifest(list_files(spark, root), ["csv", "txt"])
    assert collect_sorted_rows(manifest_df, "file_path", "file_name", "size_bytes") == [
        ("in/_x: 1%.csv", "_x: 1%", 2),
        ("in/a.b.csv", "a", 2),
        ("in/deep/y.txt", "y", 2),
        ("in/empty.csv", "empty", 0),
    ]
    assert (
        str(min(collect_sorted_values(manifest_df, "modified_minute")))
        == "1970-01-02 00:01:00"
    )


def test_returns_empty_df_when_no_files_match(spark, tmp_path):
    assert list_files(spark, str(tmp_path / "absent")).isEmpty()
    assert csv_files.read_csv(spark, str(tmp_path), "data/*/*.csv").isEmpty()
    assert archives.read_zipped_csv(spark, str(tmp_path)).isEmpty()


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    files = {
        "d/1/a.csv": "A,B\n1,2\n3\n",
        "d/2/b.csv": " b ,c,a\n4,x,5,6\n",
        "d/2/c.csv": "a,b,A\n7,8,9",
    }
    df = csv_files.read_csv(
        spark, write_files(tmp_path, files), "d/*/*.csv", ["a", "b"]
    )
    assert collect_sorted_rows(df, "a", "b") == [
        (None, "8"),
        ("1", "2"),
        ("3", None),
        ("5", "4"),
    ]


def test_repeated_header_is_read_as_data(spark, tmp_path):
    root = write_files(tmp_path, {"a.csv": "a\n1\na\n"})
    assert collect_sorted_values(csv_files.read_csv(spark, root, "*", ["a"]), "a") == [
        "1",
        "a",
    ]


def test_read_csv_inferred_rejects_reordered_columns(spark, tmp_path):
    root = write_files(tmp_path, {"1.csv": "a, b \n1,2.5\n"})
    assert csv_files.read_csv_inferred(spark, root).dtypes == [
        ("a", "int"),
        ("b", "double"),
    ]
    write_files(tmp_path, {"2.csv": "b,a\n2,1\n"})
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv_inferred(spark, root).collect()


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_fields_round_trip_from_stdlib_csv_writer(spark, tmp_path, quoting):
    rng, buffer = random.Random(1), io.StringIO()
    records = [
        [text, *rng.choices(FIELD_STRINGS, k=rng.randrange(3))]
        for text in FIELD_STRINGS
    ]
    csv.writer(buffer, quoting=quoting).writerows([["A", "b"], *records])
    files_df = list_files(spark, write_files(tmp_path, {"a.csv": buffer.getvalue()}))
    groups = {"both": F.isnotnull, "none": F.isnull}
    df = csv_files.read_records(
        checkpoint(csv_files.read_headers(files_df)), ["a"], groups
    )
    a_values, both_group, none_group = (
        df.drop("file_path").toArrow().to_pydict().values()
    )
    assert both_group == [
        [value or None for value in [*record, ""][:2]] for record in records
    ]
    assert a_values == [pair[0] for pair in both_group] and none_group == [[]] * len(
        records
    )


def test_unclosed_quote_or_invalid_byte_does_not_affect_other_lines(spark, tmp_path):
    root = write_files(
        tmp_path, {"1": b'a,b\n1,"x\n2,y"\n3,z', "2": b"a,b\n4,\xff\n5,y\n6,z"}
    )
    assert collect_sorted_values(
        csv_files.read_csv(spark, root, "*", ["a"]), "a"
    ) == list("123456")


def test_plain_csv_plan_has_no_python_operators(spark, tmp_path, capsys):
    root = write_files(tmp_path, {"k=v/a [1] +%20é{,}.csv": "a\n1\n"})
    df = csv_files.read_csv(spark, root, "*/*", ["a"])
    df.where("a = '1'").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("from_csv") == 1 and not re.search("Python|Pandas|Arrow", plan)
    assert collect_sorted_rows(df) == [("k=v/a [1] +%20é{,}.csv", "1")]


def test_large_quoted_field_is_not_truncated(spark, tmp_path):
    root = write_files(tmp_path, {"a.csv": 'a,b\n"' + '"",x' * 400_000 + '",2\n'})
    assert collect_sorted_rows(
        csv_files.read_csv(spark, root, "*", ["a", "b"]), "a", "b"
    ) == [('",x' * 400_000, "2")]


@pytest.mark.parametrize("task_bytes", [16, 41, 90, 4000])
def test_reads_each_record_once_for_any_split_size(spark, tmp_path, task_bytes):
    text = "\N{BYTE ORDER MARK}\n\r\nhead\r\néa\n\n  \nhead\nb\r\r\n"
    root = write_files(
        tmp_path, {f"{size}.csv": text + "c\n" * size for size in range(0, 40, 5)}
    )
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", str(task_bytes)),
        setting(spark, "spark.sql.files.openCostInBytes", "0"),
    ):
        actual = collect_sorted_values(
            csv_files.read_csv(spark, root, "*", ["head"]), "head"
        )
    assert actual == sorted(["éa", "  ", "head", "b\r"] * 8 + ["c"] * 140)


def test_lists_nested_directories_in_multiple_passes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_tasks, "FOLDERS_PER_WALK", 2)
    names = sorted(
        f"{a}/{b}/{c}/x.csv" for a, b, c in itertools.product("12", repeat=3)
    )
    root = write_files(tmp_path, dict.fromkeys([*names, "1/x.txt"], ""))
    assert collect_sorted_values(list_files(spark, root, "**.csv"), "path") == names


def test_reports_match_for_files_on_disk_and_in_table(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr(file_tasks, "BLOCK_BYTES", 3000)
    files = {
        row["file_path"]: row["content"]
        for row in awkward_tables.generate_tables()["landed_files"]
    }
    files_df = list_files(spark, write_files(tmp_path, files), "**.csv")
    blocks_df = csv_files.read_blocks(files_df)
    assert_same_rows(
        layouts.ragged_records(blocks_df), ragged_record_report(spark, awkward_dir)
    )
    assert_same_rows(
        layouts.inferred_types(blocks_df), csv_scan_infer(spark, awkward_dir)
    )
    assert_same_rows(
        layouts.header_layouts(csv_files.read_headers(files_df)).drop("first_file"),
        header_drift_report(spark, awkward_dir).drop("first_file"),
    )


def test_corrupt_archives_are_skipped_entirely(spark, tmp_path):
    members = {
        "x.csv": "a\n1\n\n2\n",
        "deep/y.csv": "b,A\n0,3\n",
        "z.CSV": "a\n4\n",
        "n": "fine",
    }
    valid_zip = make_zip_bytes(members, zipfile.ZIP_STORED)
    files = {
        "in/ok.zip": valid_zip,
        "in/crc.zip": valid_zip.replace(b"fine", b"fire"),
        "in/0.zip": b"",
    }
    df = archives.read_zipped_csv(spark, write_files(tmp_path, files), columns=["a"])
    assert collect_sorted_rows(df) == [
        ("in/ok.zip", "deep/y.csv", 1, "3"),
        ("in/ok.zip", "x.csv", 1, "1"),
        ("in/ok.zip", "x.csv", 2, "2"),
    ]


def test_large_archive_member_is_parsed_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "LARGE_MEMBER_BYTES", 1000)
    large_csv = "a,b\n" + "".join(f"{n},{'x' * 200}\n" for n in range(1, 30_001))
    root = write_files(
        tmp_path,
        {"a.zip": make_zip_bytes({"large.csv": large_csv, "small.csv": "a\n1"})},
    )
    df = archives.read_zipped_csv(spark, root, columns=["a"])
    df = df.withColumn("task", F.spark_partition_id())
    counts_df = df.groupBy("member").agg(
        F.expr("count_if(a = record_no)"), F.count_distinct("task")
    )
    assert collect_sorted_rows(counts_df) == [
        ("large.csv", 30_000, 4),
        ("small.csv", 1, 1),
    ]


def test_storage_failure_raises_instead_of_marking_archive_corrupt(
    tmp_path, monkeypatch
):
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("connection lost")

    class FakeFileSystem:
        def open_input_file(self, path):
            return FailingStream(make_zip_bytes({"a.csv": "a\n"}))

    monkeypatch.setattr(file_tasks, "locate", lambda uri: (FakeFileSystem(), uri))
    with pytest.raises(file_tasks.StorageError):
        list(file_tasks.inspect_archives([{"uri": "file:/a.zip"}]))
