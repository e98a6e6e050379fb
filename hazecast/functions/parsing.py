"""Strict parsers for number, date and timestamp strings. Malformed input returns null instead of raising.

Spark's casts alone are too lenient for measurements: they parse `3d` as 3 and `2024-03` as a date.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_DATE_PART = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PART = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_OFFSET = r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_DATE = rf"\A *+{_DATE_PART} *+\z"
_TIMESTAMP = (
    rf"\A *+({_DATE_PART}(?= *+\z)|{_DATE_PART}[ T]{_TIME_PART})(?:Z|({_OFFSET}))? *+\z"
)
_BIGINT_LIMIT = 2.0**63
_EXACT_DOUBLE_LIMIT = 2.0**53


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) <= sys.float_info.max, number)


def whole_part(number: Column) -> Column:
    """Truncate toward zero. Returns null if the result overflows a bigint."""
    return F.when(number < _BIGINT_LIMIT, number.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number in ASCII digits, with optional sign, exponent and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_integer_part(text: Column) -> Column:
    """Like `whole_part(parse_number(text))`, but exact for large values that would lose precision as a double."""
    number = parse_number(text)
    exact_integer = text.try_cast("decimal(38, 18)").try_cast("long")
    return F.when(F.abs(number) < _EXACT_DOUBLE_LIMIT, number.try_cast("long")).when(
        F.abs(number) <= _BIGINT_LIMIT, exact_integer
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in `YYYY-MM-DD` format."""
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a date, or a date and time with an optional `Z` or `±HH:MM` offset. Defaults to UTC."""
    local_time = F.regexp_extract(text, _TIMESTAMP, 1).try_cast("timestamp_ntz")
    offset_text = F.regexp_extract(text, _TIMESTAMP, 2)
    utc_offset = (
        F.when(offset_text != "", offset_text)
        .otherwise("00:00")
        .try_cast("interval hour to minute")
    )
    return F.concat((local_time - utc_offset).cast("string"), F.lit("Z")).try_cast(
        "timestamp"
    )
