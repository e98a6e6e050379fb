"""JSON parsing tests with hand-computed results. All payloads are synthetic and many are deliberately malformed."""

import pytest

from hazecast.plans import imports
from hazecast.sources.responses import (
    audit_responses,
    flatten,
    flatten_deduplicated_items,
    parse_responses,
)
from tests.building import column, item, records, response, table, write_tables

# The first item matches the declared schema. The quoted number in the second forces a fallback to the untyped parser.
ITEMS = {
    "typed": '{"dt":7,"components":{"co":1.5}}',
    "untyped": '{"dt":7,"components":{"co":"1.5"}}',
}


def parse_response_bodies(spark, bodies, parser: str):
    rows = [
        response(payload_id, body.replace("@", ITEMS[parser]))
        for payload_id, body in enumerate(bodies)
    ]
    return parse_responses(table(spark, "payloads", rows))


@pytest.mark.parametrize("parser", ITEMS)
def test_status_is_consistent_across_parsers(spark, parser):
    expected = {
        '{"x":1,"x":2,"list":[@]}': ("ok", 1),
        '{"x":{"y":[{"z":1,"z":{}}]},"list":[@]}': ("ok", 1),
        '{"list":[@],"list":[@,@]}': ("ok", 2),
        '{"list":3,"list":[@]}': ("ok", 1),
        '{"list":[@],"list":3}': ("malformed", None),
        '{"list":[@],"list":null}': ("empty", 0),
        '{"list":[@,{"dt":"x","dt":8}]}': ("ok", 2),
        '{"list":[@,{"dt":8,"dt":null}]}': ("bad_item", 2),
        '{"list":[@]}],"x":[1': ("malformed", None),
        '{"list":[@]}],"closed":true} junk': ("malformed", None),
        '{"list":[@]},{}]} junk': ("malformed", None),
        '{"list":[@]},{}],"x":[{}': ("malformed", None),
        '{}],"values":[{"list":[@]}': ("malformed", None),
    }
    actual = records(
        audit_responses(parse_response_bodies(spark, expected, parser)), "payload_id"
    )
    assert {
        body: (row["status"], row["n_records"])
        for body, row in zip(expected, actual, strict=True)
    } == expected


@pytest.mark.parametrize("parser", ITEMS)
def test_aqi_is_truncated_toward_zero_without_casting_to_double(spark, parser):
    expected = {
        "9007199254740993": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775807.5": 2**63 - 1,
        '" 9007199254740993 "': 2**53 + 1,
        "9223372036854775808": None,
        "-2.9": -2,
        '"1e-999999999"': 0,
        "1e30": None,
        '1,"aqi":4': 4,
    }
    bodies = ['{"list":[@,{"dt":8,"main":{"aqi":' + text + "}}]}" for text in expected]
    items_df = flatten(parse_response_bodies(spark, bodies, parser))
    assert (
        dict(
            zip(
                expected,
                column(items_df.where("position = 1"), "aqi", "payload_id"),
                strict=True,
            )
        )
        == expected
    )
    assert set(column(items_df.where("position = 0"), "co")) == {1.5}


def test_deduplication_keeps_last_item_per_timestamp(spark):
    body = [
        item(2, aqi=1),
        item(1, aqi=5),
        item(2, aqi=4),
        item(1, aqi=2),
        item(0, aqi=3),
    ]
    items_df = flatten_deduplicated_items(
        parse_responses(table(spark, "payloads", [response(1, body)]))
    )
    assert column(items_df, "aqi", "timestamp") == [3, 2, 4]


def test_metrics_file_allows_duplicate_keys_but_rejects_trailing_content(
    spark, tmp_path
):
    contents = {
        "a": '{"rmse":1.5,"x":1,"x":2}',
        "b": '{"rmse":1,"rmse":2}',
        "c": '{"rmse":1}],"x":[1',
    }
    files = [
        {
            "file_id": 1,
            "location_id": name,
            "file_name": "metrics.json",
            "content": text,
        }
        for name, text in contents.items()
    ]
    data_dir = write_tables(
        tmp_path,
        locations=[{"location_id": name} for name in contents],
        artifact_files=files,
    )
    actual = records(imports.run_artifacts_scan(spark, data_dir), "location_id")
    assert [(row["has_metrics"], row["rmse"]) for row in actual] == [
        (True, 1.5),
        (True, 2),
        (False, None),
    ]
