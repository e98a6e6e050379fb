"""Naive reference implementations of the model computations, used to verify the Spark results."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from hazecast.schema import MODEL_INPUTS

INPUTS = list(MODEL_INPUTS)


def registry(data_dir: str, model_name: str) -> list[dict]:
    """Return the registry entries for a model in ascending version order."""
    entries = pq.read_table(f"{data_dir}/model_registry.parquet").to_pylist()
    return sorted(
        (entry for entry in entries if entry["name"] == model_name),
        key=lambda entry: entry["version"],
    )


def predict(model: dict, row: dict) -> float:
    if any(pd.isna(row[name]) for name in model["feature_cols"]):
        return np.nan
    prediction = model["intercept"]
    for term in model["terms"]:
        prediction += (
            term["weight"] * (row[term["feature"]] - term["mean"]) / term["scale"]
        )
    for tree in model["trees"]:
        node = tree[0]
        while node.get("feature") is not None:
            node = tree[
                (
                    node["left_node"]
                    if row[node["feature"]] <= node["threshold"]
                    else node["right_node"]
                )
            ]
        prediction += node["leaf_value"]
    return prediction


def predict_all(model: dict, features: pd.DataFrame) -> np.ndarray:
    return np.array([predict(model, row) for row in features.to_dict("records")])


def forecast(model: dict, origins: pd.DataFrame) -> pd.DataFrame:
    forecast_rows = []
    for row in origins.to_dict("records"):
        for step in range(1, 73):
            predicted = predict(model, row)
            forecast_rows.append(
                (
                    row["location_id"],
                    step,
                    row["timestamp"] + pd.Timedelta(hours=step),
                    predicted,
                )
            )
            row = row | {"aqi_lag_1h": predicted, "aqi_roll_24h": predicted}
    return pd.DataFrame(
        forecast_rows, columns=["location_id", "step", "timestamp", "predicted_aqi"]
    ).astype({"timestamp": origins.timestamp.dtype})


def ridge(examples: pd.DataFrame, feature_cols: list[str] = INPUTS) -> dict:
    """Fit ridge regression by least squares on standardised features, with one extra row per weight for the L2 penalty."""
    x = examples[feature_cols].to_numpy(float)
    y = examples.target.to_numpy()
    has_variance = x.std(axis=0) >= 1e-9
    mean = x.mean(axis=0)
    scale = np.where(has_variance, x.std(axis=0), 1.0)
    design_matrix = np.vstack(
        [(x - mean) / scale * has_variance, np.eye(len(feature_cols))]
    )
    weights = np.linalg.lstsq(
        design_matrix,
        np.concatenate([y - y.mean(), np.zeros(len(feature_cols))]),
        rcond=None,
    )[0]
    terms = pd.DataFrame(
        {"feature": feature_cols, "mean": mean, "scale": scale, "weight": weights}
    ).to_dict("records")
    return {
        "feature_cols": feature_cols,
        "intercept": y.mean(),
        "terms": terms,
        "trees": [],
    }


def folds(examples: pd.DataFrame) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    timestamps = sorted(examples.timestamp.unique())
    test_size = len(timestamps) // 4
    test_starts = (
        [len(timestamps) - (3 - fold) * test_size for fold in range(3)]
        if test_size
        else []
    )
    return [
        (
            examples[examples.timestamp < timestamps[start]],
            examples[examples.timestamp.isin(timestamps[start : start + test_size])],
        )
        for start in test_starts
    ]


def metrics(actual, predicted) -> dict:
    actual = np.asarray(actual, float)
    if len(actual) == 0:
        return dict.fromkeys(["rmse", "mae", "r2"], np.nan)
    error = predicted - actual
    if len(actual) < 2:
        r2 = np.nan
    elif len(set(actual)) == 1:
        r2 = float(not error.any())
    else:
        r2 = 1 - (error**2).sum() / ((actual - actual.mean()) ** 2).sum()
    return {"rmse": np.sqrt((error**2).mean()), "mae": np.abs(error).mean(), "r2": r2}


def compute_ridge_fold_scores(examples: pd.DataFrame) -> list[dict]:
    scores = []
    for fold, (train, test) in enumerate(folds(examples)):
        predicted = predict_all(ridge(train), test)
        predicted = np.where(
            np.abs(predicted - test.target) <= 1e-9, test.target, predicted
        )
        scores.append(
            {"fold": fold, "n_train": len(train), "n_test": len(test)}
            | metrics(test.target, predicted)
        )
    return scores
