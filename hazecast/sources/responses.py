"""Land and validate the source's raw history responses, and flatten them into observations.

Each response is accepted or rejected as a whole, independently of the others. Its `status` is one of

- `http_error`: the request did not return 200;
- `malformed`: the body is not a single JSON object, or its `list` is not an array;
- `empty`: there are no items;
- `bad_item`: an item has a missing or invalid timestamp;
- `missing_key`: a required field is missing (only set by `validate_required_fields`);
- `ok`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from hazecast.frames import repartition_if_small
from hazecast.functions.documents import (
    variant_to_array,
    get_variant_field,
    members,
    variant_to_scalar,
    parse_json_struct,
    parse_json_variant,
)
from hazecast.functions.parsing import finite_or_null, parse_number, parse_integer_part
from hazecast.schema import POLLUTANTS, build_schema
from hazecast.sources.exports import JSON_OPTIONS
from hazecast.sources.inputs import SCHEMAS
from hazecast.sources.quarantine import quarantine
from hazecast.storage import materialize

# The last second of the year 9999.
LAST_EPOCH_SECOND = 253_402_300_799

# Pollutants that strict mode requires in every item, in addition to the AQI.
REQUIRED_POLLUTANTS = ("pm2_5", "pm10", "no2", "so2", "co", "o3")

ACCEPTED = ("ok", "empty")


def _build_item_schema(
    time_type: DataType, aqi_type: DataType, value: DataType
) -> StructType:
    return build_schema(
        dt=time_type,
        main=build_schema(aqi=aqi_type),
        components=build_schema(**dict.fromkeys(POLLUTANTS, value)),
    )


BODY = build_schema(
    list=ArrayType(_build_item_schema(LongType(), LongType(), DoubleType()))
)
LOOSE_ITEMS = ArrayType(_build_item_schema(VariantType(), StringType(), StringType()))


def land_responses(responses: DataFrame, folder: str) -> None:
    """Append responses to a landing folder as JSON lines.

    The location stays a regular field: as a partition directory name, an id could lose its zeros, spaces or case.
    """
    responses.write.mode("append").options(**JSON_OPTIONS).json(folder)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["payloads"]).options(**JSON_OPTIONS).json(folder)


def stream_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder and its subfolders as a stream."""
    return (
        spark.readStream.schema(SCHEMAS["payloads"])
        .options(**JSON_OPTIONS, recursiveFileLookup=True)
        .json(folder)
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add typed `items` and a `status` to each response. Duplicate responses are preserved.

    Most bodies match the schema and are parsed once. The rest, such as those with quoted numbers, are
    reparsed as variants so that each value can be validated individually.
    """
    body = F.when(F.col("http_status") == 200, F.col("body"))
    typed_body = F.col("typed")
    variant_body = F.col("loose")
    items = F.col("items")
    variant_list = get_variant_field(variant_body, "list")
    fallback_items = F.transform(
        F.try_variant_get(variant_body, "$.list", LOOSE_ITEMS.simpleString()),
        _parse_item,
    )
    has_valid_structure = members(variant_body).isNotNull() & (
        variant_list.isNull() | F.is_variant_null(variant_list) | items.isNotNull()
    )
    status = (
        F.when(~F.col("http_status").eqNullSafe(200), "http_error")
        .when(typed_body.isNull() & ~has_valid_structure, "malformed")
        .when(items.isNull() | (F.size(items) == 0), "empty")
        .when(
            F.exists(
                items["dt"], lambda dt: dt.isNull() | ~dt.between(0, LAST_EPOCH_SECOND)
            ),
            "bad_item",
        )
        .otherwise("ok")
    )
    return (
        repartition_if_small(responses)
        .withColumn("typed", parse_json_struct(body, BODY))
        .withColumn(
            "loose",
            F.when(
                typed_body.isNull(), parse_json_variant(responses.sparkSession, body)
            ),
        )
        .withColumn("items", F.coalesce(typed_body["list"], fallback_items))
        .select(
            *responses.columns,
            _pushdown_barrier(
                items=items, status=status, detail=F.lit(None).cast("string")
            ),
        )
    )


def validate_required_fields(parsed_df: DataFrame) -> DataFrame:
    """Reject responses that have no `list` or an item missing a required field, naming the field in `detail`.

    A field that is present but null or invalid passes. Only bodies with a null required value are reparsed.
    """
    paths = ["main.aqi", *(f"components.{name}" for name in REQUIRED_POLLUTANTS)]
    has_null = F.expr(
        f"exists(items, item -> {' OR '.join(f'item.{path} IS NULL' for path in paths)})"
    )

    def find_first_missing(item: Column) -> Column:
        return F.coalesce(
            *(F.when(get_variant_field(item, path).isNull(), path) for path in paths)
        )

    missing_per_item = F.transform(
        variant_to_array(
            get_variant_field(
                parse_json_variant(parsed_df.sparkSession, F.col("body")), "list"
            )
        ),
        find_first_missing,
    )
    missing_field = (
        F.when(~F.col("status").isin(*ACCEPTED), F.lit(None))
        .when(F.col("items").isNull(), "list")
        .when(has_null, F.array_min(missing_per_item))
    )
    status = F.when(F.col("detail").isNotNull(), "missing_key").otherwise(
        F.col("status")
    )
    other_cols = parsed_df.drop("detail").columns
    return parsed_df.select(
        *other_cols, _pushdown_barrier(detail=missing_field)
    ).withColumn("status", status)


def drop_accepted_bodies(parsed_df: DataFrame) -> DataFrame:
    """Null out accepted response bodies before writing or caching. Rejected bodies are kept for quarantine."""
    return parsed_df.withColumn(
        "body", F.when(~F.col("status").isin(*ACCEPTED), F.col("body"))
    )


def quarantine_rejected(parsed_df: DataFrame, folder: str) -> None:
    """Quarantine each rejected response once, with its body and rejection reason."""
    rejected_df = parsed_df.where(~F.col("status").isin(*ACCEPTED)).drop("items")
    quarantine(
        rejected_df.withColumnRenamed("status", "reason"), ["payload_id"], folder
    )


def parse_and_quarantine_responses(
    responses: DataFrame, quarantine_folder: str, strict: bool = False
) -> DataFrame:
    """Parse the responses once, quarantine the rejected ones, and return all of them with their status."""
    parsed_df = parse_responses(responses)
    parsed_df = materialize(
        drop_accepted_bodies(
            validate_required_fields(parsed_df) if strict else parsed_df
        ),
        "responses",
    )
    quarantine_rejected(parsed_df, quarantine_folder)
    return parsed_df


def deduplicate_responses(stored: DataFrame) -> DataFrame:
    """Deduplicate stored responses by `payload_id`, shuffling only the ids and the few rows with duplicate ids."""
    duplicate_ids_df = materialize(
        stored.groupBy("payload_id").count().where("count > 1"), "repeated-ids"
    )
    deduplicated_df = stored.join(
        duplicate_ids_df, "payload_id", "left_semi"
    ).dropDuplicates(["payload_id"])
    return stored.join(duplicate_ids_df, "payload_id", "left_anti").unionByName(
        deduplicated_df
    )


def time_range_columns() -> dict[str, Column]:
    """Return columns for the earliest and latest item timestamps of an `ok` response."""
    epoch_seconds = F.when(F.col("status") == "ok", F.col("items.dt"))
    first, last = (
        F.timestamp_seconds(agg_fn(epoch_seconds))
        for agg_fn in (F.array_min, F.array_max)
    )
    return {"first_timestamp": first, "last_timestamp": last}


def audit_responses(parsed_df: DataFrame) -> DataFrame:
    """Return one row per response with its status, item count and, for `ok` responses, time range."""
    n_records = (
        F.when(F.col("status") == "empty", 0)
        .otherwise(F.array_size("items"))
        .cast("long")
    )
    audit_cols = {"n_records": n_records} | time_range_columns()
    return (
        parsed_df.withColumns(audit_cols)
        .select("payload_id", "location_id", "status", *audit_cols)
        .distinct()
    )


def flatten(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode `ok` responses into one observation per item, with `payload_id`, `position` and `extra_cols`."""
    exploded_items = F.posexplode(
        F.when(F.col("status") == "ok", F.col("items"))
    ).alias("position", "item")
    return parsed_df.select(
        "payload_id", "location_id", *extra_cols, exploded_items
    ).select(
        "payload_id",
        "position",
        F.timestamp_seconds("item.dt").alias("timestamp"),
        "location_id",
        *(
            finite_or_null(F.col(f"item.components.{name}")).alias(name)
            for name in POLLUTANTS
        ),
        F.col("item.main.aqi").alias("aqi"),
        *extra_cols,
    )


def flatten_deduplicated_items(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Like `flatten`, but keep only the last item per timestamp within each response and omit `position`."""
    sorted_times_sql = "sort_array(transform(items, (item, place) -> struct(item.dt AS dt, place AS place)))"
    last_entries_sql = (
        "filter(times, (entry, i) -> entry.dt IS DISTINCT FROM get(times, i + 1).dt)"
    )
    items_sql = f"transform(array({sorted_times_sql}), times -> transform({last_entries_sql}, entry -> items[entry.place]))[0]"
    return flatten(parsed_df.withColumn("items", F.expr(items_sql)), *extra_cols).drop(
        "position"
    )


def _parse_item(item: Column) -> Column:
    return F.struct(
        variant_to_scalar(item["dt"], LongType()).alias("dt"),
        F.struct(parse_integer_part(item["main"]["aqi"]).alias("aqi")).alias("main"),
        F.struct(
            *(parse_number(item["components"][name]).alias(name) for name in POLLUTANTS)
        ).alias("components"),
    )


def _pushdown_barrier(**columns: Column) -> Column:
    """Wrap the columns in a single-row generator to block predicate pushdown, which would repeat the parsing."""
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
