"""Strict parsers for strings that must contain exactly one JSON value.

Spark's JSON functions stop after the first value and ignore trailing content. To detect it, the input is parsed as the
first element of a two-element array. The second is a sentinel with a random key that the input cannot forge. Trailing
content displaces the sentinel, so the input is treated as malformed. For duplicate object keys, the last value is used.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from hazecast.schema import build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_SENTINEL_KEY = f"seal{uuid.uuid4().hex}"

# Patterns for the JSON types accepted for each SQL type, as reported by `schema_of_variant`.
_JSON_TYPES = {
    "string": "^STRING",
    "int": "^BIGINT",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def parse_json_struct(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct. Returns null if it is malformed or any declared field has the wrong type."""
    envelope_schema = build_schema(
        **{
            _SENTINEL_KEY: ArrayType(
                build_schema(schema, **{_SENTINEL_KEY: BooleanType()})
            )
        },
        misfit=StringType(),
    )

    def unwrap_envelope(parsed: Column) -> Column:
        values = parsed[_SENTINEL_KEY]
        is_valid = (
            parsed["misfit"].isNull()
            & (F.size(values) == 2)
            & F.get(values, 1)[_SENTINEL_KEY]
        )
        return F.when(is_valid, values[0].dropFields(_SENTINEL_KEY))

    return _evaluate_once(
        F.from_json(_wrap_with_sentinel(text), envelope_schema, _STRICT_JSON_OPTIONS),
        unwrap_envelope,
    )


def parse_json_variant(spark: SparkSession, text: Column) -> Column:
    """Parse a JSON value into a variant. Returns null if it is malformed.

    Enables `spark.sql.variant.allowDuplicateKeys` on the session, the only way to make the parser accept duplicate keys.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return _evaluate_once(
        F.try_variant_get(
            F.try_parse_json(_wrap_with_sentinel(text)),
            f"$.{_SENTINEL_KEY}",
            "array<variant>",
        ),
        lambda values: F.when(
            (F.size(values) == 2)
            & get_variant_field(F.get(values, 1), _SENTINEL_KEY).isNotNull(),
            values[0],
        ),
    )


def get_variant_field(variant: Column, path: str) -> Column:
    """Extract the variant at a dotted path. Returns SQL null only for a missing key, not for a JSON null."""
    return F.try_variant_get(variant, f"$.{path}", "variant")


def members(variant: Column) -> Column:
    """Convert a JSON object to a map of variants. Returns null for any other type."""
    return F.try_variant_get(variant, "$", "map<string, variant>")


def variant_to_array(variant: Column) -> Column:
    """Convert a JSON array to an array of variants. Returns null for any other type."""
    return F.try_variant_get(variant, "$", "array<variant>")


def variant_to_scalar(variant: Column, data_type: DataType) -> Column:
    """Cast to `data_type`, or return null on a JSON type mismatch, e.g. `"7"` as a number or `7.5` as an integer."""
    type_name = data_type.simpleString()
    return F.when(
        F.schema_of_variant(variant).rlike(_JSON_TYPES[type_name]),
        F.try_variant_get(variant, "$", type_name),
    )


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, binding `expr` to a lambda variable so it is not re-evaluated on every reference."""
    return F.transform(F.array(expr), func)[0]
