"""Lenient parsing of numbers, flags and dates from string columns.

Leading and trailing spaces are ignored. Numbers must be plain decimals: an optional sign, ASCII
digits and at most one decimal point. Unparseable values become null instead of raising, regardless
of ANSI mode. Numbers are split with string operations, so their length does not limit precision.

Most functions take a column name and build a single SQL expression, which keeps plan construction
fast across dozens of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
)

PLAIN_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
PLAIN_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++) *+\z"
NON_ZERO_FRACTION = r"\.0*+[1-9]"
ISO_DATE = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"

_COMPACT_DATE = r"\A *+(?!0000)([0-9]{4})([0-9]{2})([0-9]{2}) *+\z"
_WITH_INTEGER_PART = r"\A *+[+-]?+[0-9]++\.?+[0-9]*+ *+\z"
_WITHOUT_INTEGER_PART = r"\A *+[+-]?+\.[0-9]++ *+\z"
_ONE = r"\A *+\+?+0*+1(?:\.0*+)?+ *+\z"
_SIGNIFICANT_PARTS = r"\A *+(?:(-)(?=.*[1-9])|[+-])?0*+([0-9]*+)\.?([0-9]*[1-9])?0* *\z"

# Any number with at most this many characters fits in a 32-bit integer.
_MAX_SAFE_INT_LENGTH = 9


def quote_identifier(col_name: str) -> str:
    """Quote a column name for SQL so that it can contain dots, spaces or keywords."""
    return "`" + col_name.replace("`", "``") + "`"


def parse_integer(col_name: str, sql_type: str = "int") -> Column:
    """Parse a number, truncating toward zero. Return null if it overflows ``sql_type``."""
    quoted = quote_identifier(col_name)
    return F.expr(f"""CASE WHEN {quoted} RLIKE r'{_WITH_INTEGER_PART}'
                 THEN try_cast(substring_index({quoted}, '.', 1) AS {sql_type})
                 WHEN {quoted} RLIKE r'{_WITHOUT_INTEGER_PART}' THEN 0 END""")


def parse_double(col_name: str) -> Column:
    """Parse a number as a double, keeping its fractional part."""
    quoted = quote_identifier(col_name)
    return F.expr(
        f"CASE WHEN {quoted} RLIKE r'{PLAIN_DECIMAL}' THEN try_cast({quoted} AS double) END"
    )


def is_one(col_name: str) -> Column:
    """Return true for any plain decimal equal to 1 and false otherwise, never null."""
    return F.expr(f"coalesce({quote_identifier(col_name)} RLIKE r'{_ONE}', false)")


def parse_date(col_name: str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` or ``yyyyMMdd`` format."""
    quoted = quote_identifier(col_name)
    return F.expr(
        f"""try_cast(CASE WHEN {quoted} RLIKE r'{ISO_DATE}' THEN trim({quoted})
                          WHEN {quoted} RLIKE r'{_COMPACT_DATE}'
                          THEN regexp_replace({quoted}, r'{_COMPACT_DATE}', '$1-$2-$3')
                     END AS date)"""
    )


def typed_value(field: StructField) -> Column:
    """Parse the string column named by ``field`` as its data type. String fields are unchanged."""
    match field.dataType:
        case StringType():
            value = F.col(quote_identifier(field.name))
        case IntegerType() | LongType():
            value = parse_integer(field.name, field.dataType.simpleString())
        case DoubleType():
            value = parse_double(field.name)
        case BooleanType():
            value = is_one(field.name)
        case DateType():
            value = parse_date(field.name)
        case unsupported:
            raise TypeError(
                f"Cannot read {field.name} from text as {unsupported.simpleString()}"
            )
    return value.alias(field.name)


def canonical_number(text: Column) -> Column:
    """Normalise a numeric string so that ``12``, ``+12.0`` and ``012.00`` compare equal."""
    return F.when(
        text.rlike(PLAIN_DECIMAL), F.regexp_replace(text, _SIGNIFICANT_PARTS, "$1$2.$3")
    )


def encode_lossy_numbers(col_names: Sequence[str]) -> Column:
    """Encode as one string the column values that a 32-bit integer might not represent exactly.

    Two rows are numerically equal if and only if this string and every ``parse_integer`` result
    match. The string is empty for nearly all rows, which a cheap pre-check detects, so rows can
    be compared by value while shuffling only integers.
    """
    quoted_names = [quote_identifier(col_name) for col_name in col_names]
    may_be_lossy = " OR ".join(
        f"contains({quoted}, '.') AND NOT endswith({quoted}, '.00')"
        f" OR octet_length({quoted}) > {_MAX_SAFE_INT_LENGTH}"
        for quoted in quoted_names
    )

    def encode_if_lossy(number: Column, index: Column) -> Column:
        is_safe_int = number.endswith(".") & (
            F.length(number) <= _MAX_SAFE_INT_LENGTH + 1
        )
        return F.when(~is_safe_int, F.concat_ws("=", index, number))

    numbers = F.transform(F.expr(f"array({', '.join(quoted_names)})"), canonical_number)
    encoded = F.array_join(F.transform(numbers, encode_if_lossy), ",")
    return F.when(F.expr(may_be_lossy), encoded).otherwise("")
