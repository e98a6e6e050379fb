"""DuckDB reference queries for `hazecast.plans.source`."""

from hazecast.plans.sql_parts import (
    AS_OF,
    LOCATION_TIME_WINDOW,
    OBSERVATION_COLUMNS,
    UTC,
    each,
    features,
    later,
    number,
    summary_statistics,
)
from hazecast.schema import POLLUTANTS

_REQUIRED_POLLUTANTS = ("pm2_5", "pm10", "no2", "so2", "co", "o3")
_IN_BACKFILL_RANGE = f"timestamp BETWEEN {later(AS_OF, -120 * 24)} AND {AS_OF}"

_RESPONSES = """
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' OR list_type NOT IN ('ARRAY', 'NULL') THEN 'malformed'
        WHEN len(items) = 0 THEN 'empty'
        WHEN list_count(times) < len(items) OR list_min(times) < 0 OR list_max(times) > 253402300799 THEN 'bad_item'
        ELSE 'ok' END AS status
    FROM (
        SELECT payload_id, location_id, http_status, TRY_CAST(body AS JSON) AS document,
            json_type(document, '$.list') AS list_type,
            json_extract(document, '$.list[*]') AS items,
            list_transform(items, lambda item: CASE WHEN json_type(item, '$.dt') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract_string(item, '$.dt') AS BIGINT) END) AS times
        FROM (SELECT DISTINCT * FROM payloads))"""


def _select_items(condition: str = "true") -> str:
    return f"""
    SELECT payload_id, (place - 1)::INT AS position, to_timestamp(dt) AS timestamp, location_id,
        {each(number("json_extract_string(item, '$.components.@')") + ' AS "@"', POLLUTANTS)},
        TRY_CAST(trunc({number("json_extract_string(item, '$.main.aqi')")}) AS BIGINT) AS aqi
    FROM (
        SELECT payload_id, location_id, unnest(items) AS item, unnest(times) AS dt,
            generate_subscripts(items, 1) AS place
        FROM ({_RESPONSES}) WHERE status = 'ok' AND {condition})"""


def _deduplicate_items(items_query: str) -> str:
    return f"""
    SELECT {OBSERVATION_COLUMNS}, payload_id FROM ({items_query})
    QUALIFY row_number() OVER (PARTITION BY location_id, timestamp ORDER BY payload_id DESC, position DESC) = 1"""


def _select_strict_rows(condition: str = "true") -> str:
    has_keys = each(
        "json_exists(item, '$.components.@')", _REQUIRED_POLLUTANTS, " AND "
    )
    is_complete = f"list_bool_and(list_transform(items, lambda item: json_exists(item, '$.main.aqi') AND {has_keys}))"
    return f"""
    SELECT timestamp, {each("@", _REQUIRED_POLLUTANTS)}, aqi,
        hour({UTC})::INT AS hour, day({UTC})::INT AS day, month({UTC})::INT AS month, location_id,
        coalesce(aqi::DOUBLE - lag(aqi) OVER ({LOCATION_TIME_WINDOW}), 0) AS aqi_change
    FROM ({_deduplicate_items(_select_items(is_complete))}) WHERE {condition}"""


PAYLOAD_AUDIT = f"""
    SELECT payload_id, location_id, status,
        CASE WHEN status IN ('ok', 'bad_item', 'empty') THEN len(items) END AS n_records,
        CASE WHEN status = 'ok' THEN to_timestamp(list_min(times)) END AS first_timestamp,
        CASE WHEN status = 'ok' THEN to_timestamp(list_max(times)) END AS last_timestamp
    FROM ({_RESPONSES})"""

PAYLOAD_FLATTEN = _select_items()

SOURCE_OBSERVATIONS = _deduplicate_items(PAYLOAD_FLATTEN)

PAYLOAD_FLATTEN_STRICT = _select_strict_rows()

PAYLOAD_FEATURES = f"""
    SELECT * EXCLUDE (position)
    FROM ({features(PAYLOAD_FLATTEN, "PARTITION BY payload_id ORDER BY timestamp, position")})
    QUALIFY position = max(position) OVER (PARTITION BY payload_id, timestamp)"""

BACKFILL_SCAN = f"SELECT * FROM ({SOURCE_OBSERVATIONS}) WHERE {_IN_BACKFILL_RANGE}"

SOURCE_CHECK = summary_statistics(
    _select_strict_rows(_IN_BACKFILL_RANGE),
    (*_REQUIRED_POLLUTANTS, "aqi", "hour", "day", "month", "aqi_change"),
    by="location_id,",
)
