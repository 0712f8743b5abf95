"""Generators for edge-case input tables. All data is synthetic, and any corruption is deliberate."""

from __future__ import annotations

import datetime
import random
import zipfile

from flightlens.schemas import (
    CAUSES,
    CLOCK_COLUMNS,
    DATASET_PREFIX,
    NUMERIC_EXTRA_COLUMNS,
    FACT_COLUMNS,
    RAW_COLUMNS,
    TRAFFIC_MEASURES,
)
from tests.support import (
    make_archive_path,
    make_csv_text,
    make_flight,
    add_line_numbers,
    make_raw_record,
    make_staging_path,
    make_zip_bytes,
)

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

AIRPORT_IDS = [1, 1, 1, 2, 2, 3, 4, 5, -7, 2**40, None]
AIRLINES = ["AA", "AA", "07", "NA", "2D", "aa", "AA ", "", 'Q"1,\\', "é\n", None]
DATES = [
    *(datetime.date(2019, 3, day) for day in (8, 9, 10, 11, 13, 20)),
    *(datetime.date(2018, month, day) for month, day in ((3, 11), (11, 4), (12, 31))),
    datetime.date(1969, 12, 31),
    datetime.date(2019, 12, 2),
    None,
]
HHMM_VALUES = [
    *(0, 5, 29, 30, 230, 300, 900, 930, 931, 2330, 2359, 2400),
    *(975, 2515, -5, -130, None),
]
NUMBER_STRINGS = [
    *("12", "12.0", "012.00", "+12", " 12 ", "12.", "12.2", "12.70", "12.7", "-12.7"),
    *(
        "0",
        "-0",
        "-0.0",
        ".5",
        "-.5",
        ".00",
        "1",
        "1.00",
        "+01.",
        "1.5",
        "2.00",
        "15",
        "14.99",
    ),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648.9",
        "-2147483649",
        "0000000000012",
        "999999999",
    ),
    *("9223372036854775807", "9223372036854775808", "9" * 45, "8" * 45),
    *("0." + "9" * 30, "1." + "0" * 30 + "1", "1." + "0" * 40),
    *(
        "",
        " ",
        ".",
        "-",
        "+-1",
        "1e3",
        "2D",
        "NaN",
        "12,5",
        "1.2.3",
        "\t12",
        "12\t",
        "١٢",
        "true",
    ),
    None,
]
DATE_STRINGS = [
    *("2019-01-15", "20190115", " 2019-01-15 ", "2020-02-29", "20191231", "1500-03-01"),
    *(
        "2019-02-29",
        "20191301",
        "2019-1-5",
        "2019-0115",
        "0000-01-01",
        "2019-01-15T00:00",
        "",
    ),
    None,
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "on_time_performance": _generate_flights(rng),
        "flight_extracts": add_line_numbers(_generate_records(rng, 1500)),
        "landed_files": _generate_file_rows(
            rng, "file_path", _generate_text_files(rng)
        ),
        "flight_archives": _generate_file_rows(
            rng, "archive_path", _generate_archives(rng)
        ),
        "t_100_carrier": _generate_traffic(rng),
        "world_area_codes": _generate_areas(rng),
        "master_coordinates": _generate_airports(rng),
        "carrier_decode": _generate_carriers(rng),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _generate_flights(rng: random.Random) -> list[dict]:
    column_values = {
        "flightdate": DATES,
        "year": [2018, 2019, 2019, None, INT_MIN],
        "month": [3, 3, 13, None],
        "originairportid": AIRPORT_IDS,
        "destairportid": AIRPORT_IDS,
        "operating_airline": AIRLINES,
        "cancelled": [False] * 8 + [True, None],
        "distance": [100, 700, 700, 0, -3, 70_000, INT_MAX, INT_MIN, None],
        "airtime": [100, 130, 0, INT_MAX, None],
        "crselapsedtime": [120, 60, -1, INT_MAX, None],
        **dict.fromkeys(CLOCK_COLUMNS, [*HHMM_VALUES, INT_MAX, INT_MIN]),
    }
    delay_values = dict.fromkeys(CAUSES, [None, 0, 0, 15, 15, 40, -20, 70_000, INT_MAX])
    rows = [
        make_flight(
            **{
                name: rng.choice(values)
                for name, values in (column_values | extra).items()
            }
        )
        for extra in [{}] * 450 + [delay_values] * 100
    ]
    return _with_duplicates(rng, [make_flight(), dict.fromkeys(FACT_COLUMNS), *rows])


def _generate_records(rng: random.Random, count: int) -> list[dict]:
    """Generate raw records that vary in few columns, producing many exact and near duplicates."""
    rows = []
    for _ in range(count):
        overrides = {
            "source_file": rng.choice(["a.csv", "B.csv", "é (1).csv"]),
            "delivered_at": datetime.datetime(2019, 3, rng.choice([9, 10]), 2, 30),
        }
        if rng.random() < 0.7:
            numeric_columns = [
                "cancelled",
                "cancelled",
                "nasdelay",
                "originairportid",
                *NUMERIC_EXTRA_COLUMNS,
            ]
            overrides[rng.choice(numeric_columns)] = rng.choice(NUMBER_STRINGS)
        else:
            overrides |= {
                "flightdate": rng.choice(DATE_STRINGS[:2] * 8 + DATE_STRINGS),
                "operating_airline": rng.choice(AIRLINES),
                "marketing_airline_network": rng.choice(["AA", "AA", "", None]),
                "flight_number_marketing_airline": rng.randrange(60),
                "tail_number": rng.choice(["N1", "N2", "N3", "n1", None]),
                "crsdeptime": rng.choice(HHMM_VALUES),
                "originairportid": rng.choice([1, 2, 2, 99]),
                "lateaircraftdelay": rng.choice([None, 0, 20, 35, INT_MAX]),
                "remarks": rng.choice([None, 'said "go", twice', '"', ",", "x" * 6000]),
            }
        rows.append(make_raw_record(**overrides))
    return rows


def _generate_csv_variants(rng: random.Random) -> dict[str, str]:
    def make_rows(count: int = 40) -> list[dict]:
        rows = [
            row
            for row in _generate_records(rng, count)
            if row["operating_airline"] != "é\n"
        ]
        return _with_duplicates(rng, rows)

    shuffled_header = [
        f" {name.upper()} " for name in rng.sample(RAW_COLUMNS, len(RAW_COLUMNS))
    ]
    extra_column_rows = [
        make_raw_record() | {"gate.no": gate} for gate in ("1", "1.0", "1", None)
    ]
    ragged_lines = '2019-01-15,2019\n\n   \n,\n""\n"a,""b""",""\n' + "9," * 50 + "\n"
    return {
        "plain": make_csv_text(*make_rows(300)),
        "shuffled [1]": make_csv_text(*make_rows(), header=shuffled_header),
        "windows.v2": "\N{BYTE ORDER MARK}\r\n\r\n"
        + make_csv_text(*make_rows()).replace("\n", ",\r\n"),
        "ragged (1)": (
            make_csv_text(*make_rows()) + ragged_lines + "2019-01-16,20\r19"
        ).rstrip("\n"),
        "gated": make_csv_text(*extra_column_rows, header=[*RAW_COLUMNS, "Gate.No"]),
        "facts_only": make_csv_text(*make_rows(), header=FACT_COLUMNS),
        "extra_twice": make_csv_text(*make_rows(), header=[*RAW_COLUMNS, "DepDelay"]),
        "lacking": make_csv_text(*make_rows(), header=RAW_COLUMNS[1:]),
        "twice": make_csv_text(*make_rows(), header=[*RAW_COLUMNS, "Distance"]),
        "header_only": make_csv_text(),
        "blank": "\n\r\n",
        "empty": "",
    }


def _generate_text_files(rng: random.Random) -> dict[str, str]:
    variants = _generate_csv_variants(rng)
    mixed_types_csv = "i,b,d,t,s,n,\n1,2147483648,1.,2019-01-15,2019-01-15,,\n -2 ,3,4, 2020-02-29,20190115,,\n"
    return {
        **{make_staging_path(tag): text for tag, text in variants.items()},
        **{
            f"data/2019_01/{DATASET_PREFIX}_{tag}.csv": text
            for tag, text in variants.items()
        },
        make_staging_path("plain (1)"): variants["plain"],
        f"staging/{DATASET_PREFIX}_other.csv": variants["gated"],
        f"staging/{DATASET_PREFIX}.CSV": variants["gated"],
        "data/2019_02/_types: 100%.csv": mixed_types_csv,
        "data/2019_02/deeper/long.csv": "a,b\n" + "1,2\n\n3\n" * 1500,
        "data/2019_02/accents.csv": "YEAR,PORTE D'EMBARQUÉ\n2019,1\n",
        "data/.csv": "\N{BYTE ORDER MARK}",
        "data/csv": mixed_types_csv,
    }


def _generate_archives(rng: random.Random) -> dict[str, bytes]:
    variants = _generate_csv_variants(rng)
    valid_csv = variants["gated"]
    uncompressed_zip = make_zip_bytes(
        {"a.csv": valid_csv, "readme.html": "all is well"}, zipfile.ZIP_STORED
    )
    return {
        **{
            make_archive_path(tag): make_zip_bytes({"f.csv": text})
            for tag, text in variants.items()
        },
        make_archive_path("two"): make_zip_bytes(
            {"a.csv": valid_csv, "x.csv/": "", "deep/er/a.csv": valid_csv}
        ),
        make_archive_path("half_bad"): make_zip_bytes(
            {"a.csv": valid_csv, "b.csv": variants["lacking"]}
        ),
        make_archive_path("no_csv"): make_zip_bytes(
            {"a.CSV": valid_csv, "readme.html": ""}
        ),
        make_archive_path("no_members"): make_zip_bytes({}),
        make_archive_path("bzip2"): make_zip_bytes(
            {"é.csv": valid_csv}, zipfile.ZIP_BZIP2
        ),
        make_archive_path("bad_readme"): uncompressed_zip.replace(
            b"is well", b"is hell"
        ),
        make_archive_path("cut_off"): uncompressed_zip[:-30],
        make_archive_path("headless"): uncompressed_zip[40:],
        make_archive_path("not_zip"): b"<html>",
        make_archive_path("zero_bytes"): b"",
        "input/_other: {1}.zip": uncompressed_zip,
        "input/deeper/x.zip": uncompressed_zip,
        "input/x.zip.tmp": uncompressed_zip,
    }


def _generate_file_rows(
    rng: random.Random, path_column: str, contents: dict
) -> list[dict]:
    timestamps = [datetime.datetime(2019, 3, day, 2, 30, 59, 999) for day in (9, 10)]
    return [
        {path_column: path, "modified_at": rng.choice(timestamps), "content": content}
        for path, content in contents.items()
    ]


def _generate_traffic(rng: random.Random) -> list[dict]:
    measure_values = [
        120.0,
        7.9,
        0.9,
        -7.9,
        2147483647.9,
        2147483648.0,
        float("nan"),
        float("-inf"),
        None,
    ]
    column_values = {
        "year": [2019, 2019, None],
        "month": [3, 3, 13, 4],
        "originairportid": AIRPORT_IDS,
        "destairportid": AIRPORT_IDS,
        "uniquecarrier": AIRLINES,
        **dict.fromkeys(TRAFFIC_MEASURES, measure_values),
    }
    rows = [
        {name: rng.choice(values) for name, values in column_values.items()}
        for _ in range(400)
    ]
    return _with_duplicates(rng, rows)


def _generate_areas(rng: random.Random) -> list[dict]:
    rows = [
        {
            "wac": version % 4,
            "wacseqid2": version,
            "wacname": f"area {version}",
            "countrycode": rng.choice(["US", "NA", None]),
            "islatest": rng.choice([True, False, None]) if version % 4 else None,
        }
        for version in range(12)
    ]
    return _with_duplicates(rng, rows)


def _generate_airports(rng: random.Random) -> list[dict]:
    area_by_airport = {1: 1, 2: 0, 3: 77, 4: None, 2**40: 2, 8: 3}
    rows = [
        {
            "airportid": airport_id,
            "airportseqid": airport_id * 10 + version,
            "airport": rng.choice(["AAA", "BBB", None]),
            "airportname": f" name {version}",
            "airportcityname": f"city {airport_id}.{version}",
            "airportwac": area_code,
            "airportislatest": rng.choice([True, False, None]),
        }
        for airport_id, area_code in area_by_airport.items()
        for version in range(3)
    ]
    return _with_duplicates(rng, rows)


def _generate_carriers(rng: random.Random) -> list[dict]:
    rows = [
        {
            "uniquecarrier": code,
            "uniquecarriername": name,
            "airlineid": 1,
            "wac": area_code,
        }
        for code, name, area_code in [
            ("AA", "alpha", 1),
            ("AA", "Zulu", 77),
            ("AA", None, None),
            ("07", None, 1),
            ("NA", "Nowhere Air", 77),
            ("", "Blank Air", 2),
            (None, "Nameless", 1),
            (None, None, 77),
        ]
    ]
    return _with_duplicates(rng, rows)
