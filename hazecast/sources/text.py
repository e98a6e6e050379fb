"""Parse and validate observations that arrive as raw strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.parsing import parse_number, parse_timestamp, whole_part
from hazecast.operators.cleaning import drop_invalid, keep_last
from hazecast.schema import MEASUREMENTS, OBSERVATION_SCHEMA

_PARSED_COLUMNS = ("timestamp", *MEASUREMENTS)


def conform_text(raw_df: DataFrame) -> DataFrame:
    """Cast distinct rows to the feature table's types. `n_unreadable` counts non-blank values that failed to parse."""
    typed_cols = _typed_columns()
    typed_cols["aqi"] = whole_part(typed_cols["aqi"])
    n_non_blank = F.expr(
        " + ".join(f"IF(trim(`{name}`) <> '', 1, 0)" for name in _PARSED_COLUMNS)
    )
    n_parsed = F.expr(
        " + ".join(f"IF(`{name}` IS NULL, 0, 1)" for name in _PARSED_COLUMNS)
    )
    return (
        raw_df.distinct()
        .withColumns(typed_cols | {"n_written": n_non_blank})
        .select(
            "row_id",
            *OBSERVATION_SCHEMA.names,
            (F.col("n_written") - n_parsed).alias("n_unreadable"),
        )
    )


def import_text(raw_df: DataFrame) -> DataFrame:
    """Return the last row for each valid key, if that row passes validation. Fractional AQI values are preserved."""
    valid_key_df = raw_df.withColumns(_typed_columns()).where(
        _invalid_key_reason(F.col("timestamp")).isNull()
    )
    return drop_invalid(keep_last(valid_key_df, "row_id")).select(
        *OBSERVATION_SCHEMA.names, "row_id"
    )


def get_invalid_key_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that `import_text` rejects for an invalid key, with the rejection reason."""
    reason = _invalid_key_reason(parse_timestamp(F.col("timestamp")))
    return raw_df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def _typed_columns() -> dict[str, Column]:
    numeric_cols = {name: parse_number(F.col(name)) for name in MEASUREMENTS}
    return {"timestamp": parse_timestamp(F.col("timestamp"))} | numeric_cols


def _invalid_key_reason(timestamp: Column) -> Column:
    has_no_location = F.coalesce("location_id", F.lit("")) == ""
    return F.when(has_no_location, "no_location").when(
        timestamp.isNull(), "unreadable_timestamp"
    )
