"""Backfill job: rebuild recent months of features from the source, then produce a three-day forecast from them."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from hazecast.jobs.workspace import Workspace
from hazecast.models.forecasting import forecast_recursively, get_latest_features
from hazecast.operators.cleaning import drop_invalid
from hazecast.operators.features import with_features
from hazecast.operators.incremental import deduplicate_items, filter_trailing_days
from hazecast.operators.ordered import apply_per_group
from hazecast.operators.published import aggregate_daily_forecasts
from hazecast.schema import FEATURE_SCHEMA, LOCATION_KEY
from hazecast.sources.registry import load_model
from hazecast.sources.responses import (
    flatten_deduplicated_items,
    parse_and_quarantine_responses,
)
from hazecast.storage import materialize, scratch_scope

BACKFILL_DAYS = 120


class EmptyBackfillError(RuntimeError):
    """Raised when the source has no valid observations in the backfill range."""


@dataclass(frozen=True)
class Outlook:
    hourly: DataFrame
    daily: DataFrame


def rebuild_from_source(
    workspace: Workspace,
    responses: DataFrame,
    as_of: datetime,
    days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Build cleaned feature rows using only the last `days` days of source data."""
    items = flatten_deduplicated_items(
        parse_and_quarantine_responses(responses, workspace.quarantine("responses"))
    )
    recent_items = filter_trailing_days(items, as_of, days)
    features = apply_per_group(
        recent_items,
        LOCATION_KEY,
        lambda group_df, layout: with_features(deduplicate_items(group_df), layout),
    )
    return materialize(drop_invalid(features).select(*FEATURE_SCHEMA.names), "backfill")


def backfill(
    workspace: Workspace,
    responses: DataFrame,
    as_of: datetime,
    days: int = BACKFILL_DAYS,
) -> Outlook:
    """Upsert the rebuilt features, forecast from them with the latest champion model, and overwrite the CSV exports."""
    champion = load_model(workspace.registry().entries())
    with scratch_scope(workspace.spark):
        features = rebuild_from_source(workspace, responses, as_of, days)
        if features.isEmpty():
            raise EmptyBackfillError(
                f"The responses hold no valid observation in the {days} days up to {as_of}"
            )
        workspace.feature_table().upsert(features)

        exports = workspace.exports("forecast")
        hourly = exports.write_csv(
            "hourly", forecast_recursively(get_latest_features(features), champion)
        )
    return Outlook(
        hourly, exports.write_csv("daily", aggregate_daily_forecasts(hourly))
    )
