"""Source data quality check: parse recent responses in strict mode and profile them before relying on the feed."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from hazecast.functions.utc import calendar_columns
from hazecast.jobs.backfill import BACKFILL_DAYS
from hazecast.jobs.workspace import Workspace
from hazecast.operators.features import aqi_change_or_zero
from hazecast.operators.incremental import deduplicate_items, filter_trailing_days
from hazecast.operators.ordered import with_window_columns
from hazecast.operators.profile import count_filled, describe_series
from hazecast.operators.series import get_earliest_rows
from hazecast.schema import OBSERVATION_KEY, LOCATION_KEY
from hazecast.sources.responses import (
    REQUIRED_POLLUTANTS,
    audit_responses,
    flatten_deduplicated_items,
    parse_and_quarantine_responses,
)
from hazecast.storage import materialize, scratch_scope

CHECKED_COLUMNS = (
    "timestamp",
    *REQUIRED_POLLUTANTS,
    "aqi",
    "hour",
    "day",
    "month",
    "location_id",
    "aqi_change",
)


@dataclass(frozen=True)
class SourceReport:
    """Response statuses and sizes, each location's first rows, column types and completeness, and summary statistics."""

    responses: DataFrame
    preview: DataFrame
    columns: DataFrame
    profile: DataFrame


def build_check_table(items: DataFrame) -> DataFrame:
    """Build the table to profile: one uncleaned row per key, with calendar and AQI change columns."""
    observations = deduplicate_items(items).withColumns(calendar_columns())
    with_aqi_change = with_window_columns(
        observations,
        LOCATION_KEY,
        "timestamp",
        lambda window: {"aqi_change": aqi_change_or_zero(window)},
        back=1,
    )
    return with_aqi_change.select(*CHECKED_COLUMNS)


def check_source(
    workspace: Workspace,
    responses: DataFrame,
    as_of: datetime,
    days: int = BACKFILL_DAYS,
) -> SourceReport:
    """Export a report on the `days` days up to `as_of`. Invalid responses are quarantined with a rejection reason."""
    with scratch_scope(workspace.spark):
        parsed_responses = parse_and_quarantine_responses(
            responses, workspace.quarantine("strict_responses"), strict=True
        )
        observations = materialize(
            build_check_table(
                filter_trailing_days(
                    flatten_deduplicated_items(parsed_responses), as_of, days
                )
            ),
            "checked",
        )
        numeric_columns = [
            name for name in CHECKED_COLUMNS if name not in OBSERVATION_KEY
        ]
        exports = workspace.exports("source_check")
        return SourceReport(
            responses=exports.write_parquet(
                "responses", audit_responses(parsed_responses)
            ),
            preview=exports.write_parquet("preview", get_earliest_rows(observations)),
            columns=exports.write_parquet("columns", count_filled(observations)),
            profile=exports.write_parquet(
                "profile", describe_series(observations, numeric_columns)
            ),
        )
