"""Feature table ingestion: the initial load, hourly incremental loads, and repair of late-arriving values."""

import logging
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame

from hazecast.jobs.workspace import Workspace
from hazecast.operators import incremental
from hazecast.operators.cleaning import get_latest_observations
from hazecast.operators.features import with_features
from hazecast.operators.ordered import apply_per_group
from hazecast.schema import LOCATION_KEY
from hazecast.sources.responses import (
    flatten_deduplicated_items,
    parse_and_quarantine_responses,
)
from hazecast.sources.series_ends import SeriesEnds
from hazecast.storage import materialize, scratch_scope

log = logging.getLogger(__name__)


def load_readings(workspace: Workspace, readings: DataFrame) -> None:
    """Build features from the full log of readings and upsert them. Rows are stored uncleaned and cleaned on read."""
    with scratch_scope(workspace.spark):
        features = apply_per_group(
            readings,
            LOCATION_KEY,
            lambda group_df, layout: with_features(
                get_latest_observations(group_df), layout
            ),
        )
        workspace.feature_table().upsert(features, unique=True)


def ingest_hourly(
    workspace: Workspace,
    locations: DataFrame,
    responses: DataFrame,
    as_of: datetime,
    context: Literal["overlap", "stored"] = "overlap",
) -> int:
    """Ingest each served location's observations after its watermark, up to `as_of`. Returns the number of rows added.

    `context` selects the history for lags and rolling means: the 24-hour overlap in the responses (`overlap`) or the
    feature table (`stored`). Existing rows are never updated, even if the source has corrected them. Each response is
    parsed by the first run that sees its id.
    """
    table = workspace.feature_table()
    # Recover first: a partially written batch would advance the watermarks past its unwritten rows.
    table.recover()
    with scratch_scope(workspace.spark):
        series_ends = (
            SeriesEnds.newest_history(table)
            if context == "stored"
            else SeriesEnds.newest_keys(table)
        )
        parsed_responses = workspace.parsed_responses()
        table.retries.run(
            lambda: parsed_responses.take_in(
                responses, workspace.quarantine("responses")
            )
        )
        watermarks = incremental.get_location_watermarks(
            locations, series_ends.rows, as_of
        )
        observations = incremental.get_fetched_observations(
            parsed_responses.items_near(watermarks, as_of), as_of
        )
        if context == "stored":
            new_features = incremental.build_new_features_from_history(
                observations, series_ends.rows
            )
        else:
            new_features = incremental.build_new_features_from_overlap(observations)

        batch = materialize(new_features, "new-rows")
        n_added = batch.count()
        if n_added:
            table.upsert(batch)
            table.retries.run(series_ends.remember)
    log.info("Added %d rows up to %s", n_added, as_of)
    return n_added


def repair_late_values(workspace: Workspace, responses: DataFrame) -> DataFrame:
    """Apply the late and corrected values that the hourly ingest ignores. Returns the recomputed feature rows."""
    table = workspace.feature_table()
    table.recover()
    items = flatten_deduplicated_items(
        parse_and_quarantine_responses(responses, workspace.quarantine("responses"))
    )
    watermarks = incremental.get_stored_watermarks(SeriesEnds.newest_keys(table).rows)
    corrections = incremental.detect_corrections(
        incremental.deduplicate_items(items),
        table.read(table.dates_of(items)),
        watermarks,
    )
    recomputed_features = materialize(
        incremental.recompute_affected_features(
            table.read(), materialize(corrections, "repairs")
        ),
        "repaired",
    )
    table.upsert(recomputed_features)
    return recomputed_features
