"""Tests that numbers, flags and dates parsed from strings exactly match Python's own types."""

import datetime
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightlens.functions import text_values
from flightlens.schemas import STRING, schema_of
from tests.awkward_tables import DATE_STRINGS, NUMBER_STRINGS
from tests.support import make_df, setting

NUMBER_LIKE = st.from_regex(
    r" ?[+-]?[019]{0,22}\.?[019]{0,4} ?", fullmatch=True
) | st.text("01.+- e\t", max_size=5)


def make_text_df(spark, texts):
    return make_df(spark, schema_of(text=STRING), [{"text": text} for text in texts])


def parse_exact_number(text):
    is_decimal = text and re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text)
    return Fraction(text.strip()) if is_decimal else None


def to_int_if_fits(value, bits):
    in_range = value is not None and -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1)
    return int(value) if in_range else None


def assert_number_parsing(spark, texts):
    rows = make_text_df(spark, texts).select(
        "text",
        text_values.parse_integer("text").alias("small"),
        text_values.parse_integer("text", "bigint").alias("large"),
        text_values.parse_double("text").alias("real"),
        text_values.is_one("text").alias("one"),
        text_values.canonical_number(F.col("text")).alias("canonical"),
        text_values.encode_lossy_numbers(["text"]).alias("inexact"),
    )
    rows = rows.collect()
    for row in rows:
        value = parse_exact_number(row.text)
        assert row.small == to_int_if_fits(value, 32)
        assert row.large == to_int_if_fits(value, 64)
        assert row.real == (None if value is None else float(value))
        assert row.one is (value == 1)

    values = [parse_exact_number(row.text) for row in rows]
    for keys in ([r.canonical for r in rows], [(r.small, r.inexact) for r in rows]):
        assert len(set(values)) == len(set(keys)) == len(set(zip(values, keys)))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numeric_edge_cases(spark, ansi):
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert_number_parsing(spark, NUMBER_STRINGS)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMBER_LIKE, min_size=40, max_size=80))
def test_parses_generated_numeric_strings(spark, texts):
    assert_number_parsing(spark, texts)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_dates_in_supported_formats(spark, ansi):
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        parsed_df = make_text_df(spark, DATE_STRINGS).select(
            "text", text_values.parse_date("text")
        )
        assert {text: date for text, date in parsed_df.collect() if date} == {
            "2019-01-15": datetime.date(2019, 1, 15),
            "20190115": datetime.date(2019, 1, 15),
            " 2019-01-15 ": datetime.date(2019, 1, 15),
            "2020-02-29": datetime.date(2020, 2, 29),
            "20191231": datetime.date(2019, 12, 31),
            "1500-03-01": datetime.date(1500, 3, 1),
        }
