"""Queries that parse raw text: exported observations and artifacts from single-location training runs."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.plans.dataset import Dataset
from hazecast.sources.artifacts import bad_validation_lines, saved_runs, validation_days
from hazecast.sources.quarantine import quarantine
from hazecast.sources.text import conform_text, import_text, get_invalid_key_rows


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast text observations to the feature table's types and count the unparseable values in each row."""
    return conform_text(Dataset(spark, data_dir).table("text_readings"))


def text_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text observations, keep the latest per key and clean them. Rows with an invalid key are quarantined."""
    dataset = Dataset(spark, data_dir)
    text_df = dataset.table("text_readings")
    quarantine(
        get_invalid_key_rows(text_df),
        ["row_id"],
        dataset.workspace().quarantine("text_readings"),
    )
    return import_text(text_df)


def validation_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each location's saved daily validation series. Malformed lines are quarantined."""
    dataset = Dataset(spark, data_dir)
    files_df = dataset.table("artifact_files")
    quarantine(
        bad_validation_lines(files_df),
        ["file_id", "line_number"],
        dataset.workspace().quarantine("validation"),
    )
    return validation_days(files_df)


def run_artifacts_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each served location's saved run summary and feature list, using dashboard defaults for missing keys."""
    dataset = Dataset(spark, data_dir)
    return saved_runs(dataset.table("locations"), dataset.table("artifact_files"))
