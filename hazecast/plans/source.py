"""Queries over the raw source API responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.backfill import BACKFILL_DAYS
from hazecast.jobs.source_check import check_source, build_check_table
from hazecast.operators.features import build_features_per_response
from hazecast.operators.incremental import deduplicate_items, filter_trailing_days
from hazecast.plans.dataset import AS_OF, Dataset
from hazecast.sources.responses import (
    audit_responses,
    flatten,
    land_responses,
    flatten_deduplicated_items,
    deduplicate_responses,
    parse_responses,
    read_landed,
    parse_and_quarantine_responses,
)
from hazecast.storage import create_scratch_dir


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's status, record count and time range, to identify requests that need a retry."""
    return audit_responses(parse_responses(Dataset(spark, data_dir).table("payloads")))


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into one typed observation per item, and quarantine invalid responses."""
    dataset = Dataset(spark, data_dir)
    return flatten(
        deduplicate_responses(
            parse_and_quarantine_responses(
                dataset.table("payloads"), dataset.workspace().quarantine("responses")
            )
        )
    )


def payload_flatten_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the source check table using only responses in which every item has all required keys."""
    dataset = Dataset(spark, data_dir)
    parsed_df = parse_and_quarantine_responses(
        dataset.table("payloads"),
        dataset.workspace().quarantine("strict_responses"),
        strict=True,
    )
    return build_check_table(flatten_deduplicated_items(parsed_df))


def payload_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each response independently, as a single ingest call would."""
    return build_features_per_response(
        flatten(Dataset(spark, data_dir).parsed_responses())
    )


def backfill_scan(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Land the responses as JSON files and read back the latest version of each observation in the backfill range."""
    landing_dir = create_scratch_dir(spark, "landing")
    land_responses(Dataset(spark, data_dir).table("payloads"), landing_dir)
    return deduplicate_items(
        filter_trailing_days(
            flatten_deduplicated_items(
                parse_responses(read_landed(spark, landing_dir))
            ),
            as_of,
            days,
        )
    )


def source_check(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Run the source check and return summary statistics per location and numeric column."""
    dataset = Dataset(spark, data_dir)
    return check_source(
        dataset.workspace(), dataset.table("payloads"), as_of, days
    ).profile
