"""DuckDB reference queries for the ingestion and data quality plans."""

from wayline.plans import shared_sql as shared

FLIGHT_JSON_INGEST = f"SELECT * EXCLUDE (line_no) FROM {shared.VALID_FLIGHT_LINES}"

FIRE_CSV_INGEST = f"SELECT * EXCLUDE (line_no) FROM {shared.VALID_FIRE_LINES}"

PICKUP_CSV_INGEST = f"SELECT * EXCLUDE (line_no) FROM {shared.VALID_PICKUP_LINES}"

FLIGHT_JSON_SCHEMA_DISCOVERY = f"""
    SELECT key AS field_name, CASE
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT') AND try_cast(value AS BIGINT) IS NOT NULL)
            FILTER (kind IS NOT NULL) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        ELSE 'string' END AS inferred_type, count(kind) AS filled
    FROM (SELECT *, nullif(type, 'NULL') AS kind FROM {shared.JSON_FIELDS})
    GROUP BY key
"""

FLIGHT_UNSEEN_CATEGORIES = f"""
    SELECT feature, category, flights FROM {shared.category_index(shared.VALID_FLIGHT_LINES)}
    ANTI JOIN {shared.category_index(shared.USABLE_FLIGHTS)} USING (feature, category)
"""

DELIVERY_QUALITY_REPORT = f"""
    SELECT feed, file_name, count(*) AS total_lines,
        count(*) FILTER (status = 'skipped') AS skipped_lines,
        count(*) FILTER (status = 'valid') AS valid_lines,
        count(*) FILTER (status = 'bad') AS bad_lines,
        min(line_no) FILTER (status = 'bad') AS first_bad_line
    FROM (
        SELECT 'flight' AS feed, file_name, line_no, status FROM {shared.FLIGHT_LINES}
        UNION ALL SELECT 'pickup', file_name, line_no, status FROM {shared.PICKUP_LINES}
        UNION ALL SELECT 'fire', file_name, line_no, status FROM {shared.FIRE_LINES})
    GROUP BY ALL
"""

PICKUP_MESSAGE_PARSE = f"""
    SELECT shard, msg_offset, rdt IS NOT NULL AS is_valid, dt, lat, lon, base, rdt
    FROM pickup_messages LEFT JOIN {shared.VALID_MESSAGES} USING (shard, msg_offset)
"""

_FAILED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN NULL ELSE '{name}' END"
    for name in (
        "crsdeptime",
        "depdelay",
        "crsarrtime",
        "arrdelay",
        "crselapsedtime",
        "dist",
    )
)
FLIGHT_RECORD_CHECK = f"""
    SELECT _id, concat_ws(',', {_FAILED_COLUMN_EXPRS}) AS failed_columns FROM flights WHERE failed_columns <> ''
"""
