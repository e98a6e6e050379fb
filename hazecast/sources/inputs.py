"""Explicit schemas and readers for the input tables, each stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from hazecast.schema import (
    MEASUREMENT_SCHEMA,
    MEASUREMENTS,
    MODEL_PARAMETERS_SCHEMA,
    METRICS_SCHEMA,
    build_schema,
)

SCHEMAS = {
    "locations": build_schema(
        location_id=StringType(), lat=DoubleType(), lon=DoubleType()
    ),
    "readings": build_schema(
        build_schema(
            ingest_seq=LongType(), location_id=StringType(), timestamp=TimestampType()
        ),
        MEASUREMENT_SCHEMA,
    ),
    "payloads": build_schema(
        payload_id=LongType(),
        location_id=StringType(),
        fetched_at=TimestampType(),
        start_ts=LongType(),
        end_ts=LongType(),
        http_status=IntegerType(),
        body=StringType(),
    ),
    "text_readings": build_schema(
        row_id=LongType(),
        **dict.fromkeys(("location_id", "timestamp", *MEASUREMENTS), StringType()),
    ),
    "training_runs": build_schema(
        run_id=LongType(),
        started_at=TimestampType(),
        horizon_hours=IntegerType(),
        n_rows_train=LongType(),
        feature_cols=ArrayType(StringType()),
    ),
    "fold_predictions": build_schema(
        run_id=LongType(),
        model_key=StringType(),
        fold=IntegerType(),
        location_id=StringType(),
        timestamp=TimestampType(),
        actual=DoubleType(),
        predicted=DoubleType(),
    ),
    "issued_forecasts": build_schema(
        location_id=StringType(),
        issued_at=TimestampType(),
        timestamp=TimestampType(),
        predicted_aqi=DoubleType(),
    ),
    "artifact_files": build_schema(
        file_id=LongType(),
        location_id=StringType(),
        file_name=StringType(),
        content=StringType(),
    ),
    "model_registry": build_schema(
        build_schema(
            model_id=LongType(),
            name=StringType(),
            version=IntegerType(),
            description=StringType(),
        ),
        METRICS_SCHEMA,
        MODEL_PARAMETERS_SCHEMA,
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. The path must be a directory, with new rows arriving as new files."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
