"""Edge-case tests for column expressions. All malformed inputs are synthetic."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from hazecast.frames import create_local_df
from hazecast.functions.categories import label
from hazecast.functions.documents import parse_json_struct, parse_json_variant
from hazecast.functions.metrics import fit_metrics
from hazecast.functions.parsing import parse_number, parse_timestamp, whole_part
from hazecast.functions.utc import add_hours, calendar_columns, utc_date
from hazecast.schema import build_schema
from tests.building import column


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    def assert_expression_results(expression, data_type, expected: dict) -> None:
        rows = [{"place": i, "value": value} for i, value in enumerate(expected)]
        input_df = create_local_df(
            spark, rows, build_schema(place=IntegerType(), value=data_type)
        ).repartition(1)
        results = column(
            input_df.withColumn("result", expression(F.col("value"))), "result", "place"
        )
        assert dict(zip(expected, results, strict=True)) == expected

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_expression_results
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_number(check):
    invalid = [
        "x",
        "NaN",
        "inf",
        "1e999",
        "12,5",
        "3d",
        "0x1p3",
        "１２",
        "1\n",
        "\t1",
        ".",
        "e3",
        "",
        None,
    ]
    invalid.append("-" * 5000)
    check(
        parse_number,
        StringType(),
        {" 1.5 ": 1.5, ".5": 0.5, "+2": 2, "-1E3": -1000} | dict.fromkeys(invalid),
    )


def test_whole_part_truncates_and_returns_null_on_overflow(check):
    check(
        whole_part,
        DoubleType(),
        {
            2.9: 2,
            -2.9: -2,
            -(2.0**63): -(2**63),
            2.0**63: None,
            -1e30: None,
            None: None,
        },
    )


def test_parse_timestamp(check):
    valid = {
        "2024-01-01T02:00:00+05:00": utc(2023, 12, 31, 21),
        " 2024-03-10 02:30:00 ": utc(2024, 3, 10, 2, 30),
        "2024-02-29": utc(2024, 2, 29),
        "2024-01-01 00:00:00.5-00:30": utc(2024, 1, 1, 0, 30, 0, 500_000),
        "1969-12-31T23:59:59.999999Z": utc(1969, 12, 31, 23, 59, 59, 999_999),
    }
    out_of_range = [
        "2023-02-29",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01 00:00:00+25:00",
        "0000-01-01",
    ]
    unsupported = [
        "2024-01",
        "2024-01-01Z",
        "2024-01-01 00:00",
        "2024-01-01 00:00:00.1234567",
        "1704067200",
        "",
        None,
    ]
    check(
        parse_timestamp, StringType(), valid | dict.fromkeys(out_of_range + unsupported)
    )


def test_labels_round_half_to_even_and_clamp(check):
    expected = {
        0.2: "Good",
        2.5: "Fair",
        3.5: "Poor",
        4.5: "Poor",
        1e300: "Very Poor",
        math.nan: None,
        None: None,
    }
    check(label, DoubleType(), expected)


def test_calendar_functions_use_utc(check):
    week = {
        utc(2024, 1, 5, 23): [23, 5, 1, 4, 0],
        utc(2024, 1, 6): [0, 6, 1, 5, 1],
        utc(2024, 1, 8): [0, 8, 1, 0, 0],
    }
    before_epoch = utc(1969, 12, 31, 23, 59, 59, 500_000)
    expected = week | {before_epoch: [23, 31, 12, 2, 0]}
    check(lambda ts: F.array(*calendar_columns(ts).values()), TimestampType(), expected)
    check(utc_date, TimestampType(), {before_epoch: date(1969, 12, 31)})
    check(
        lambda ts: add_hours(ts, 24),
        TimestampType(),
        {utc(2024, 3, 10): utc(2024, 3, 11)},
    )


def test_json_parsers_require_exactly_one_standard_json_value(spark, check):
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        "",
        None,
    ]
    expected = {' {"a": 1, "b": []}\n': True} | dict.fromkeys(malformed, False)
    check(
        lambda text: parse_json_variant(spark, text).isNotNull(), StringType(), expected
    )
    check(
        lambda text: parse_json_struct(text, build_schema(a=LongType())).isNotNull(),
        StringType(),
        expected,
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 2), (3, 5)], (math.sqrt(5 / 3), 1, -1.5)),
        ([(3, 3), (3, 3)], (0, 0, 1)),
        ([(3, 3), (3, 4)], (math.sqrt(0.5), 0.5, 0)),
        ([(3, 4)], (1, 1, None)),
    ],
)
def test_metrics(spark, pairs, expected):
    assert spark.createDataFrame(pairs, ["actual", "predicted"]).agg(
        *fit_metrics()
    ).first() == pytest.approx(expected)
