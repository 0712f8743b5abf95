"""Table schemas, column groups and key constraints."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, then nullable ``columns``, in order."""
    fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


FACT_SCHEMA = schema_of(
    flightdate=DATE,
    year=INT,
    month=INT,
    dayofmonth=INT,
    dayofweek=INT,
    originairportid=BIGINT,
    destairportid=BIGINT,
    operating_airline=STRING,
    crsdeptime=INT,
    deptime=INT,
    crsarrtime=INT,
    arrtime=INT,
    wheelsoff=INT,
    wheelson=INT,
    cancelled=BOOLEAN,
    crselapsedtime=INT,
    actualelapsedtime=INT,
    airtime=INT,
    flights=INT,
    distance=INT,
    carrierdelay=INT,
    weatherdelay=INT,
    nasdelay=INT,
    securitydelay=INT,
    lateaircraftdelay=INT,
)
FACT_COLUMNS = tuple(FACT_SCHEMA.names)

# The five delay cause columns in schema order, mapped to their report labels.
CAUSE_LABELS = {
    "carrierdelay": "Carrier Delay",
    "weatherdelay": "Weather Delay",
    "nasdelay": "NAS Delay",
    "securitydelay": "Security Delay",
    "lateaircraftdelay": "Late Aircraft Delay",
}
CAUSES = tuple(CAUSE_LABELS)

# Local times in hhmm format.
CLOCK_COLUMNS = (
    "crsdeptime",
    "deptime",
    "crsarrtime",
    "arrtime",
    "wheelsoff",
    "wheelson",
)

# Columns that must be null for a cancelled flight.
ACTUAL_COLUMNS = ("deptime", "arrtime", "actualelapsedtime", "airtime", *CAUSES)

MONTH_KEY = ("year", "month")
ROUTE_KEY = ("originairportid", "destairportid")

# Natural key of the fact table, which has no flight number.
SCHEDULED_FLIGHT_KEY = ("flightdate", "operating_airline", *ROUTE_KEY, "crsdeptime")

# Source file name prefixes for the whole dataset and for its current series.
DATASET_PREFIX = "On_Time_Marketing_Carrier_On_Time_Performance"
DOWNLOAD_PREFIX = "On_Time_Marketing_Carrier_On_Time_Performance_Beginning_January_2018"

# Source columns excluded from the fact table, followed by their numeric subset.
EXTRA_COLUMNS = (
    "marketing_airline_network",
    "flight_number_marketing_airline",
    "origin",
    "dest",
    "depdelay",
    "arrdelay",
    "tail_number",
    "origincityname",
    "remarks",
)
NUMERIC_EXTRA_COLUMNS = ("flight_number_marketing_airline", "depdelay", "arrdelay")
RAW_COLUMNS = FACT_COLUMNS + EXTRA_COLUMNS

EXTRACTS_SCHEMA = schema_of(
    source_file=STRING,
    line_no=BIGINT,
    delivered_at=TIMESTAMP,
    **dict.fromkeys(RAW_COLUMNS, STRING),
)

EXPLORATION_SCHEMA = schema_of(
    year=INT,
    month=INT,
    dayofmonth=INT,
    dayofweek=INT,
    flightdate=DATE,
    marketing_airline_network=STRING,
    flight_number_marketing_airline=INT,
    origin=STRING,
    dest=STRING,
    depdelay=DOUBLE,
    arrdelay=DOUBLE,
    cancelled=DOUBLE,
    **dict.fromkeys(CAUSES, DOUBLE),
)

AREAS_SCHEMA = schema_of(
    wac=BIGINT,
    wacseqid2=BIGINT,
    wacname=STRING,
    countryname=STRING,
    countrycode=STRING,
    statecode=STRING,
    statename=STRING,
    islatest=BOOLEAN,
)

AIRPORTS_SCHEMA = schema_of(
    airportid=BIGINT,
    airportseqid=BIGINT,
    airport=STRING,
    airportname=STRING,
    airportcityname=STRING,
    airportcountryname=STRING,
    airportcountrycodeiso=STRING,
    airportstatename=STRING,
    airportstatecode=STRING,
    airportwac=BIGINT,
    airportislatest=BOOLEAN,
)

CARRIERS_SCHEMA = schema_of(
    uniquecarrier=STRING,
    uniqcarrierentity=STRING,
    uniquecarriername=STRING,
    airlineid=BIGINT,
    carrier=STRING,
    carrierentity=STRING,
    carriername=STRING,
    wac=BIGINT,
)

TRAFFIC_SCHEMA = schema_of(
    year=INT,
    month=INT,
    originairportid=BIGINT,
    destairportid=BIGINT,
    uniquecarrier=STRING,
    passengers=INT,
    freight=INT,
    mail=INT,
    distance=INT,
)
TRAFFIC_MEASURES = ("passengers", "freight", "mail", "distance")

# Schemas of the input tables in a data directory, keyed by table name.
INPUT_TABLES = {
    "on_time_performance": FACT_SCHEMA,
    "flight_extracts": EXTRACTS_SCHEMA,
    "flight_archives": schema_of(
        archive_path=STRING, modified_at=TIMESTAMP, content=BinaryType()
    ),
    "landed_files": schema_of(file_path=STRING, modified_at=TIMESTAMP, content=STRING),
    "t_100_carrier": schema_of(
        TRAFFIC_SCHEMA[:5], **dict.fromkeys(TRAFFIC_MEASURES, DOUBLE)
    ),
    "world_area_codes": AREAS_SCHEMA,
    "master_coordinates": AIRPORTS_SCHEMA,
    "carrier_decode": CARRIERS_SCHEMA,
}

PRIMARY_KEYS = {
    "world_area_codes": "wac",
    "master_coordinates": "airportid",
    "carrier_decode": "uniquecarrier",
}


class ForeignKey(NamedTuple):
    """A column that references the primary key of the ``parent`` table."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("master_coordinates", "airportwac", "world_area_codes"),
    ForeignKey("carrier_decode", "wac", "world_area_codes"),
    ForeignKey("on_time_performance", "originairportid", "master_coordinates"),
    ForeignKey("on_time_performance", "destairportid", "master_coordinates"),
    ForeignKey("on_time_performance", "operating_airline", "carrier_decode"),
    ForeignKey("t_100_carrier", "originairportid", "master_coordinates"),
    ForeignKey("t_100_carrier", "destairportid", "master_coordinates"),
    ForeignKey("t_100_carrier", "uniquecarrier", "carrier_decode"),
)
