"""Column names and schemas shared by all jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOCATION_KEY = ["location_id"]
OBSERVATION_KEY = ["location_id", "timestamp"]

# Source measurements: eight pollutant concentrations in µg/m³ and the source's own AQI, from 1 (good) to 5.
POLLUTANTS = ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
MEASUREMENTS = (*POLLUTANTS, "aqi")

# Derived feature columns and the 19 model inputs, in order. The current AQI is not a model input.
CALENDAR_COLUMNS = ("hour", "day", "month", "day_of_week", "is_weekend")
HISTORY_COLUMNS = (
    "aqi_change",
    "aqi_lag_1h",
    "aqi_lag_24h",
    "pm2_5_lag_24h",
    "aqi_roll_24h",
    "pm2_5_roll_24h",
)
MODEL_INPUTS = (*POLLUTANTS, *CALENDAR_COLUMNS, *HISTORY_COLUMNS)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [
        field for base_schema in base_schemas for field in base_schema.fields
    ]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


MEASUREMENT_SCHEMA = build_schema(
    **dict.fromkeys(POLLUTANTS, DoubleType()), aqi=LongType()
)
OBSERVATION_SCHEMA = build_schema(
    build_schema(timestamp=TimestampType(), location_id=StringType()),
    MEASUREMENT_SCHEMA,
)
FEATURE_SCHEMA = build_schema(
    OBSERVATION_SCHEMA,
    **dict.fromkeys(CALENDAR_COLUMNS, IntegerType()),
    **dict.fromkeys(HISTORY_COLUMNS, DoubleType()),
)

METRICS_SCHEMA = build_schema(rmse=DoubleType(), mae=DoubleType(), r2=DoubleType())

# Stored model format. A prediction is the sum of the intercept, the linear terms and one leaf value per tree.
LINEAR_TERM_SCHEMA = build_schema(
    feature=StringType(), mean=DoubleType(), scale=DoubleType(), weight=DoubleType()
)
TREE_NODE_SCHEMA = build_schema(
    feature=StringType(),
    threshold=DoubleType(),
    left_node=IntegerType(),
    right_node=IntegerType(),
    leaf_value=DoubleType(),
)
MODEL_PARAMETERS_SCHEMA = build_schema(
    model_key=StringType(),
    horizon_hours=IntegerType(),
    feature_cols=ArrayType(StringType()),
    intercept=DoubleType(),
    terms=ArrayType(LINEAR_TERM_SCHEMA),
    trees=ArrayType(ArrayType(TREE_NODE_SCHEMA)),
)
LOCAL_MODEL_SCHEMA = build_schema(MODEL_PARAMETERS_SCHEMA, location_id=StringType())
