"""A small synthetic dataset in which every table is deliberately as dirty as its schema allows."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from hazecast.schema import MEASUREMENTS, MODEL_INPUTS, POLLUTANTS
from tests.building import (
    hour,
    item,
    make_leaf,
    make_reading,
    make_registry_entry,
    response,
    split,
    write_tables,
)

# Hour offsets for the queries' default "now" and for the start and end of each location's series.
NOW_HOUR = 264
SERIES_HOUR_RANGES = {
    "busy": (0, NOW_HOUR - 60),
    "Busy": (90, NOW_HOUR - 30),
    "busy ": (150, NOW_HOUR + 5),
    "007": (120, NOW_HOUR - 80),
    'Quay, "old" mill/a=b': (100, NOW_HOUR - 10),
    "#霧\\é\nnorth": (30, 85),
    "": (140, 191),
    "lone": (200, 201),
}
ONLY_LISTED, UNLISTED = "silent", "stranger"

EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "1e999",
    "7,5",
    "3d",
    "0x10",
    "１２",
    " 2.5 ",
    "+2",
    ".5",
    "5.",
    "1E1",
    "-3",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024-02-30",
    "2024-04",
    "2024-04-20 24:00:00",
    "2024-04-20 01:00",
    "20/04/2024",
    "2024-04-20Z",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "[]",
    "null",
    "{}",
    '{"list":null}',
    '{"list":[]}',
    '{"list":"[]"}',
    '{"list":{}}',
    '{"List":[{"dt":1}]}',
    '{"list":[{"dt":1714000000}',
    '{"list":[{"dt":1714000000}]} trailing',
    '[{"list":[{"dt":1714000000}]}]',
    '{"list":[{"dt":1714000000},null]}',
    '{"list":[7,{"dt":1714000000}]}',
    '{"list":[{"dt":"1714000000"}]}',
    '{"list":[{"dt":1714000000.0}]}',
    '{"list":[{"dt":-1}]}',
    '{"list":[{"dt":253402300800}]}',
    '{"list":[{"dt":99999999999999999999999}]}',
    '{"list":[{"dt":0}]}',
    '{"list":[{"dt":1714500001,"main":3,"components":[1]}]}',
    '{"list":[{"dt":1714500002,"main":{"AQI":1,"aqi":1e30},"components":{"co":true,"no":{"v":1},"o3":-0.5}}]}',
]


def write_awkward_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_tables(
        folder,
        locations=[
            {"location_id": name, "lat": 1.5, "lon": -2.5}
            for name in [*list(SERIES_HOUR_RANGES)[:-1], ONLY_LISTED]
        ],
        readings=_with_duplicates(rng, _generate_readings(rng)),
        payloads=_with_duplicates(rng, _generate_payloads(rng)),
        text_readings=_with_duplicates(rng, _generate_text_readings(rng)),
        training_runs=[
            {
                "run_id": 1,
                "started_at": hour(0),
                "horizon_hours": 24,
                "n_rows_train": 9,
                "feature_cols": ["no", "co"],
            },
            {"run_id": 2, "started_at": hour(1), "horizon_hours": 72},
        ],
        fold_predictions=_with_duplicates(rng, _generate_fold_predictions(rng)),
        issued_forecasts=_with_duplicates(rng, _generate_issued_forecasts(rng)),
        artifact_files=_generate_artifact_files(),
        model_registry=_generate_model_registry(rng),
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_measurements(rng: random.Random, hour_offset: float) -> dict:
    """Generate measurements from a noisy daily sine wave, with occasional null or out-of-range values."""
    concentration = 40 + 30 * math.sin(hour_offset * math.tau / 24) + rng.uniform(-5, 5)
    values = {
        name: round(concentration * rng.uniform(0.8, 1.2), 2) for name in POLLUTANTS
    } | {"aqi": 1 + int(concentration / 16)}
    if rng.random() < 0.05:
        values[rng.choice(POLLUTANTS)] = rng.choice([None, -9999.0, 0.0])
    if rng.random() < 0.03:
        values["aqi"] = rng.choice([None, 0, 9])
    return values


def _generate_readings(rng: random.Random) -> list[dict]:
    arrivals = []
    for location, (start_hour, end_hour) in SERIES_HOUR_RANGES.items():
        for hour_offset in range(start_hour, end_hour):
            if rng.random() < 0.03 and location != "lone":
                continue
            event_hour = hour_offset + rng.choice([0] * 40 + [0.25, 1e-4])
            n_deliveries = rng.choice(
                [1, 3, 4] if location == "busy" else [1] * 15 + [2]
            )
            arrivals += [
                (hour_offset + rng.choice([0] * 12 + [3, 150]), event_hour, location)
                for _ in range(n_deliveries)
            ]
    rows = [
        make_reading(
            3 * index,
            event_hour,
            location_id=location,
            **_generate_measurements(rng, event_hour),
        )
        for index, (_, event_hour, location) in enumerate(sorted(arrivals))
    ]
    for row in rng.sample(rows, 25):
        row[rng.choice(["pm2_5", "nh3"])] = math.nan
    return [*rows, make_reading(-1, 7, aqi=None, location_id="never valid")]


def _generate_payloads(rng: random.Random) -> list[dict]:
    response_args = [(body, "busy", 200) for body in EDGE_CASE_BODIES]
    for location in [*SERIES_HOUR_RANGES, ONLY_LISTED, UNLISTED]:
        for _ in range(3):
            end_hour = rng.randrange(NOW_HOUR - 60, NOW_HOUR + 10)
            hours = [
                offset
                for offset in range(end_hour - 60, end_hour)
                if rng.random() > 0.03
            ]
            items = [
                item(offset, **_generate_measurements(rng, offset))
                for offset in rng.sample(hours, len(hours)) + hours[-2:]
            ]
            if rng.random() < 0.4:
                for entry, value in zip(items, EDGE_CASE_NUMBERS, strict=False):
                    entry["components"]["pm2_5"] = entry["main"]["aqi"] = value
            if rng.random() < 0.3:
                del items[3]["components"][rng.choice(["pm10", "nh3"])]
            response_args.append((items, location, rng.choice([200] * 8 + [503, None])))
    rng.shuffle(response_args)
    return [response(2 * index, *args) for index, args in enumerate(response_args)]


def _generate_text_readings(rng: random.Random) -> list[dict]:
    def generate_timestamp_text(hour_offset: int) -> str | None:
        timestamp = hour(hour_offset).replace(tzinfo=None)
        variants = [
            f"{timestamp}",
            f" {timestamp.isoformat()}Z ",
            f"{timestamp + timedelta(hours=5.5)}+05:30",
            f"{timestamp - timedelta(minutes=30)}.000-00:30",
            f"{timestamp.isoformat()}.123456",
            f"{timestamp.date()}",
        ]
        return rng.choice(variants * 4 + EDGE_CASE_TIMESTAMPS)

    return [
        {"row_id": row_id, "location_id": rng.choice(["a", "a", "A", " ", "", None])}
        | {"timestamp": generate_timestamp_text(row_id % 30)}
        | {
            name: rng.choice(EDGE_CASE_NUMBERS + ["1", "4.5", "5.5", "1e19"] * 5)
            for name in MEASUREMENTS
        }
        for row_id in range(400)
    ]


def _generate_fold_predictions(rng: random.Random) -> list[dict]:
    def make_rows(run_id, model_keys, n_rows, value_fn):
        return [
            {
                "run_id": run_id,
                "model_key": model_key,
                "fold": fold,
                "location_id": location,
            }
            | {"timestamp": hour(7 * index + fold)}
            | dict(
                zip(
                    ["actual", "predicted"],
                    value_fn(model_key, fold, index),
                    strict=True,
                )
            )
            for model_key in model_keys
            for fold in range(3)
            for index, location in zip(
                range(n_rows), list(SERIES_HOUR_RANGES) * n_rows, strict=False
            )
        ]

    edge_case_predictions = [None, math.nan, 2.5, 3.5, -1.0, 7.0] + [2.2] * 4
    return [
        *make_rows(
            1,
            ["ridge", "rf", "gbr"],
            40,
            lambda *_: (
                rng.choice([1, 2, 3, 4, 5, None]),
                rng.choice(edge_case_predictions),
            ),
        ),
        *make_rows(
            2,
            ["gbr", "rf", "Zeta", "alpha"],
            20,
            lambda model_key, fold, index: (1 + index % 5, 0.1 * index),
        ),
        *make_rows(
            5,
            ["ridge", "rf"],
            3,
            lambda model_key, fold, index: (
                3,
                math.nan if fold == 2 else 3 + (model_key == "ridge"),
            ),
        ),
        *make_rows(7, ["gbr"], 1, lambda model_key, fold, index: (2, 2.5)),
        *make_rows(9, ["ridge"], 2, lambda model_key, fold, index: (None, 1)),
    ]


def _generate_issued_forecasts(rng: random.Random) -> list[dict]:
    return [
        {
            "location_id": location,
            "issued_at": hour(issue_hour) + timedelta(microseconds=delay_us),
            "timestamp": hour(issue_hour + lead_hours),
            "predicted_aqi": rng.choice(
                [None, math.nan, 0.2, 2.5, 3.5, 4.5, 7.0, rng.uniform(1, 5)]
            ),
        }
        for location in [*SERIES_HOUR_RANGES, UNLISTED]
        for issue_hour, delay_us in zip(
            rng.sample(range(20, NOW_HOUR), 3), [0, 1, 90_000_000], strict=True
        )
        for lead_hours in [-100, *range(-2, rng.choice([5, 72]))]
    ]


def _generate_artifact_files() -> list[dict]:
    valid_metrics = {
        "best_model_key": "rf",
        "best_model_name": "Random Forest",
        "rmse": 0.5,
        "mae": 1,
        "r2": -2e-3,
    }
    header = "date,actual,predicted,abs_error"
    contents = {
        "metrics.json": [
            json.dumps(
                valid_metrics | {"horizon_hours": 24, "n_rows_train": 5_000_000_000},
                indent=2,
            ),
            '{"other": 1}',
            '{"best_model_name": null, "rmse": "0.5", "mae": null, "horizon_hours": 24.5, "best_model_key": 3}',
            "{}",
            json.dumps(valid_metrics)[:-9],
            json.dumps([valid_metrics]),
            None,
            json.dumps(valid_metrics),
        ],
        "feature_cols.json": [
            '["no", "co"]',
            "[]",
            '["co"',
            '["co", 1]',
            '{"a": "co"}',
            '[\n "pm10"\n]',
            "",
        ],
        "last_split_predictions_daily.csv": [
            f"{header}\n2024-01-01,1,2.5,1.5\n2024-01-01,1,2.5,1.5\n\n 2024-01-02 , 3 ,nan,\n",
            f"{header}\r\n2024-02-30,1,1,0\r\n\r\n2024-02-29,1e0,-1,2\r\n2024-03-01,1\r\n2024-03-02,1,1,0,extra",
            f'{header}\n"2024-01-01",1,1,0\n2024-01-03,"1,5",0\n2024-1-4,1,1,0',
            "2024-01-01,1,1,0\n2024-01-02,2,2,0",
            header,
            "",
            None,
        ],
        "metrics.json.bak": [json.dumps(valid_metrics)] * 4,
    }
    files = [
        {"location_id": location, "file_name": name, "content": content}
        for name, variants in contents.items()
        for location, content in zip(SERIES_HOUR_RANGES, variants, strict=False)
    ]
    return [file | {"file_id": file_id} for file_id, file in enumerate(files)]


def generate_random_tree(rng: random.Random, feature_cols, depth: int) -> list[dict]:
    """Generate an unbalanced tree with some thresholds that integer-valued features can match exactly."""
    nodes: list[dict] = []

    def add_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(make_leaf(rng.uniform(-0.4, 0.4)))
        if remaining_depth and rng.random() < 0.85:
            feature = rng.choice(feature_cols)
            threshold = (
                rng.uniform(10, 70)
                if "pm" in feature
                else rng.choice([2.0, 3.0, rng.uniform(1, 5)])
            )
            nodes[node_index] = split(
                feature,
                threshold,
                add_subtree(remaining_depth - 1),
                add_subtree(remaining_depth - 1),
            )
        return node_index

    add_subtree(depth)
    return nodes


def _generate_model_registry(rng: random.Random) -> list[dict]:
    feature_subset = ["pm10", "aqi_roll_24h", "hour", "aqi_lag_1h", "pm2_5"]
    weights = {name: rng.uniform(-0.02, 0.02) for name in MODEL_INPUTS} | {
        "aqi_lag_1h": 0.5,
        "aqi_roll_24h": 0.4,
    }

    def generate_trees(n_trees: int, depth: int) -> list:
        return [
            generate_random_tree(rng, feature_subset, depth) for _ in range(n_trees)
        ]

    return [
        make_registry_entry(
            "aqi_champion_24h",
            10,
            feature_subset,
            3.0,
            trees=generate_trees(12, 3),
            rmse=math.nan,
        ),
        make_registry_entry(
            "aqi_champion_24h",
            2,
            MODEL_INPUTS,
            0.3,
            weights,
            horizon_hours=72,
            rmse=0.4,
        ),
        make_registry_entry(
            "aqi_champion_24h",
            9,
            feature_subset,
            2.0,
            {"hour": 0.05},
            generate_trees(3, 6),
            rmse=0.1,
            description="mixed",
        ),
        make_registry_entry(
            "aqi_champion_24h", 3, feature_subset, 2.0, horizon_hours=5000
        ),
        make_registry_entry("AQI_champion_24h", 50, feature_subset, 9.0),
        make_registry_entry("aqi_ridge_24h", 4, MODEL_INPUTS[::-1], 0.3, weights),
        make_registry_entry(
            "aqi_rf_24h",
            1,
            feature_subset,
            3.0,
            trees=generate_trees(4, 6),
            model_key="rf",
        ),
    ]
