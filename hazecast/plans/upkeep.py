"""Feature table maintenance queries: watermarks, incremental loads, upserts and repairs."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.frames import union_all
from hazecast.functions.utc import utc_date
from hazecast.jobs.backfill import rebuild_from_source
from hazecast.jobs.drills import stopping_mid_write
from hazecast.jobs.ingest import ingest_hourly, repair_late_values
from hazecast.operators import incremental
from hazecast.operators.profile import extent_columns
from hazecast.plans.dataset import AS_OF, Dataset
from hazecast.schema import (
    FEATURE_SCHEMA,
    OBSERVATION_KEY,
    LOCATION_KEY,
    OBSERVATION_SCHEMA,
)
from hazecast.sources.keyed_table import KeyedTable
from hazecast.sources.responses import flatten_deduplicated_items
from hazecast.storage import materialize


def high_water_mark(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each configured location's watermark (latest stored timestamp) and the time range of its next fetch."""
    return incremental.with_fetch_range(
        _get_watermarks(Dataset(spark, data_dir), as_of), as_of
    )


def new_rows_only(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the source observations that are newer than their location's watermark."""
    data = Dataset(spark, data_dir)
    fetched_df = _get_fetched_observations(data, _get_watermarks(data, as_of), as_of)
    return incremental.filter_after_watermark(fetched_df).select(
        *OBSERVATION_SCHEMA.names, "payload_id"
    )


def batch_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the expected hourly ingest status per configured location: `no_data`, `nothing_new` or `new_rows`."""
    data = Dataset(spark, data_dir)
    watermarks_df = _get_watermarks(data, as_of)
    return incremental.summarize_fetch_status(
        _get_fetched_observations(data, watermarks_df, as_of), watermarks_df
    )


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late and corrected source values that the hourly ingest skips, to identify rows to repair."""
    data = Dataset(spark, data_dir)
    source_df = incremental.deduplicate_items(
        flatten_deduplicated_items(data.parsed_responses())
    )
    corrections_df = incremental.detect_corrections(
        source_df,
        data.observations(),
        incremental.get_stored_watermarks(data.table("readings")),
    )
    return corrections_df.select(
        *OBSERVATION_KEY,
        "kind",
        "changed",
        "stored_aqi",
        F.col("aqi").alias("source_aqi"),
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run one hourly ingest and return the feature table."""
    data = Dataset(spark, data_dir)
    workspace = data.workspace(features=True)
    ingest_hourly(workspace, data.table("locations"), data.table("payloads"), as_of)
    return workspace.existing_feature_table().read()


def incremental_refresh_restart(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the feature table after three daily ingests, with the second interrupted mid-write and retried."""
    data = Dataset(spark, data_dir)
    workspace = data.workspace(features=True)
    locations_df = data.table("locations")
    responses_df = data.table("payloads")
    ingest_hourly(workspace, locations_df, responses_df, as_of - timedelta(days=2))
    with stopping_mid_write(workspace) as failing_workspace:
        ingest_hourly(
            failing_workspace, locations_df, responses_df, as_of - timedelta(days=1)
        )
    ingest_hourly(workspace, locations_df, responses_df, as_of - timedelta(days=1))
    ingest_hourly(workspace, locations_df, responses_df, as_of)
    return workspace.existing_feature_table().read()


def incremental_stored_context(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the rows added by an hourly ingest that uses stored history for lags and rolling means."""
    data = Dataset(spark, data_dir)
    workspace = data.workspace(features=True)
    ingest_hourly(
        workspace,
        data.table("locations"),
        data.table("payloads"),
        as_of,
        context="stored",
    )
    previous_watermarks_df = incremental.get_stored_watermarks(data.table("readings"))
    added_df = incremental.filter_after_watermark(
        workspace.existing_feature_table()
        .read()
        .join(previous_watermarks_df, LOCATION_KEY, "left")
    )
    return added_df.select(*FEATURE_SCHEMA.names)


def feature_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late and corrected values to the feature table and return the recomputed rows."""
    data = Dataset(spark, data_dir)
    return repair_late_values(data.workspace(features=True), data.table("payloads"))


def feature_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the same backfill twice and return the feature table with the action applied to each row."""
    data = Dataset(spark, data_dir)
    workspace = data.workspace(features=True)
    table = workspace.feature_table()
    batch_df = rebuild_from_source(workspace, data.table("payloads"), as_of)
    joined_keys_df = batch_df.select(*OBSERVATION_KEY).join(
        table.read().select(*OBSERVATION_KEY, F.lit("replaced").alias("action")),
        OBSERVATION_KEY,
        "left",
    )
    actions_df = materialize(joined_keys_df.fillna({"action": "inserted"}), "actions")
    table.upsert(batch_df)
    table.upsert(batch_df)
    return table.read_labelled(actions_df, "action").fillna({"action": "kept"})


def feature_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a reopened, populated version of the feature table and a new, empty version."""
    populated_workspace = Dataset(spark, data_dir).workspace(features=True)
    next_version_workspace = replace(
        populated_workspace, table_version=populated_workspace.table_version + 1
    )
    return union_all(
        _summarize_table(workspace.feature_table())
        for workspace in (populated_workspace, next_version_workspace)
    )


def _get_watermarks(data: Dataset, as_of: datetime) -> DataFrame:
    return incremental.get_location_watermarks(
        data.table("locations"), data.table("readings"), as_of
    )


def _get_fetched_observations(
    data: Dataset, watermarks_df: DataFrame, as_of: datetime
) -> DataFrame:
    return incremental.get_fetched_observations(
        flatten_deduplicated_items(
            data.parsed_responses().join(watermarks_df, LOCATION_KEY), "mark"
        ),
        as_of,
    )


def _summarize_table(table: KeyedTable) -> DataFrame:
    df = table.read()
    n_rows, n_locations, *time_range = extent_columns()
    return df.agg(
        F.lit(table.spec.name).alias("name"),
        F.lit(table.spec.version).alias("version"),
        F.lit(len(df.columns)).alias("n_columns"),
        n_rows,
        n_locations,
        F.count_distinct(utc_date("timestamp")).alias("n_dates"),
        *time_range,
    )
