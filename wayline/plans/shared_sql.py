"""DuckDB subqueries shared by the reference queries.

They deliberately parse lines and messages differently from the library, so they serve as an independent check.
"""

from __future__ import annotations

_NUMBER_PATTERN = r"-?\d+(\.\d+)?([eE][-+]?\d+)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def finite(expr: str) -> str:
    """Build a SQL expression that replaces non-finite values of ``expr`` with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def with_nearest_center(points: str, centers: str = "pickup_centers") -> str:
    """Build a subquery that assigns each point to its nearest center.

    Adds ``sq_dist``, ``cid``, ``clat`` and ``clon``. Points without finite coordinates are dropped.
    """
    return f"""(
        SELECT * EXCLUDE (best), unnest(best) FROM (
            SELECT *, list_min([
                {{'sq_dist': (lat - c.clat) * (lat - c.clat) + (lon - c.clon) * (lon - c.clon),
                  'cid': c.cid, 'clat': c.clat, 'clon': c.clon}} FOR c IN model]) AS best
            FROM (SELECT *, (SELECT list(c) FROM {centers} c) AS model FROM {points})
            WHERE isfinite(lat) AND isfinite(lon)))"""


def _parse_value(expr: str, type_name: str) -> str:
    return {
        "text": expr,
        "int": rf"CASE WHEN regexp_full_match({expr}, '-?\d+') THEN try_cast({expr} AS INTEGER) END",
        "number": finite(
            f"CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN try_cast({expr} AS DOUBLE) END"
        ),
        "time": f"CASE WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}') THEN try_cast({expr} AS TIMESTAMP) END",
    }[type_name]


def _parse_csv_lines(table: str, is_header: str, **schema: str) -> str:
    field_pattern = '("[^"]*"|[^",]*)'
    raw_exprs = {
        name: f"""nullif(trim(fields[{i}], '"'), '')"""
        for i, name in enumerate(schema, start=1)
    }
    select_list = ", ".join(
        f"{_parse_value(raw_exprs[name], type_name)} AS {name}"
        for name, type_name in schema.items()
    )
    all_fields_valid = " AND ".join(
        f"({expr} IS NULL OR {name} IS NOT NULL)" for name, expr in raw_exprs.items()
    )
    return f"""(
        SELECT file_name, line_no, {select_list}, CASE
            WHEN {is_header} OR trim(line, ' ') = '' THEN 'skipped'
            WHEN regexp_full_match(line || ',', '({field_pattern},){{{len(schema)}}}') AND {all_fields_valid} THEN 'valid'
            ELSE 'bad' END AS status
        FROM (SELECT *, regexp_extract_all(line || ',', '{field_pattern},', 1) AS fields FROM {table}))"""


def _parse_flight_lines(**schema: str) -> str:
    raw_exprs = {name: f"nullif(fields['{name}']::VARCHAR, 'null')" for name in schema}
    parsed_exprs = {
        name: (
            f"fields['{name}'] ->> '$'"
            if type_name == "text"
            else _parse_value(raw_exprs[name], type_name)
        )
        for name, type_name in schema.items()
    }
    all_fields_valid = " AND ".join(
        f"({raw_exprs[name]} IS NULL OR {name} IS NOT NULL)" for name in schema
    )
    return f"""(
        SELECT file_name, line_no, {", ".join(f"({expr}) AS {name.lower()}" for name, expr in parsed_exprs.items())}, CASE
            WHEN trim(line, ' ') = '' THEN 'skipped'
            WHEN {_IS_OBJECT} AND {all_fields_valid} THEN 'valid'
            ELSE 'bad' END AS status
        FROM flight_lines LEFT JOIN (
            SELECT file_name, line_no, map_from_entries(list((key, value))) AS fields FROM {JSON_FIELDS} GROUP BY ALL
        ) USING (file_name, line_no))"""


def _valid(lines: str) -> str:
    return f"(SELECT * EXCLUDE (status) FROM {lines} WHERE status = 'valid')"


_IS_OBJECT = "json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT'"
JSON_FIELDS = f"""(
    SELECT file_name, line_no, field.key, field.value, field.type
    FROM flight_lines, json_each(CASE WHEN {_IS_OBJECT} THEN line END) AS field
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no, field.key ORDER BY field.id DESC) = 1)"""

FLIGHT_LINES = _parse_flight_lines(
    _id="text",
    dofW="int",
    carrier="text",
    origin="text",
    dest="text",
    crsdephour="int",
    crsdeptime="number",
    depdelay="number",
    crsarrtime="number",
    arrdelay="number",
    crselapsedtime="number",
    dist="number",
)
PICKUP_LINES = _parse_csv_lines(
    "pickup_lines", "false", dt="time", lat="number", lon="number", base="text"
)
FIRE_LINES = _parse_csv_lines(
    "fire_lines",
    "line_no = 1",
    area="number",
    perimeter="number",
    firenum="number",
    fire_id="number",
    lat="number",
    lon="number",
    fire_date="time",
    julian="int",
    gmt="int",
    temp_k="number",
    spix="number",
    tpix="number",
    src="text",
    sat_src="text",
    conf="int",
    frp="number",
)
VALID_FLIGHT_LINES, VALID_PICKUP_LINES, VALID_FIRE_LINES = map(
    _valid, [FLIGHT_LINES, PICKUP_LINES, FIRE_LINES]
)

DECODED_MESSAGES = f"""(
    SELECT shard, msg_offset, msg_ts, payload,
        {_parse_value("fields[1]", "time")} AS dt, {_parse_value("fields[2]", "number")} AS lat,
        {_parse_value("fields[3]", "number")} AS lon, fields[4] AS base, fields[5] AS rdt, CASE
            WHEN payload IS NULL THEN 'null_payload'
            WHEN fields IS NULL THEN 'not_utf8'
            WHEN rdt IS NULL THEN 'too_few_fields'
            WHEN dt IS NULL THEN 'bad_time'
            WHEN lat + 0 * lon IS NULL THEN 'bad_number'
            WHEN rdt = '' THEN 'empty_key' END AS reason
    FROM (SELECT *, string_split(try(decode(payload)), ',') AS fields FROM pickup_messages))"""
VALID_MESSAGES = (
    f"(SELECT * EXCLUDE (payload, reason) FROM {DECODED_MESSAGES} WHERE reason IS NULL)"
)
ENRICHED_MESSAGES = (
    f"(SELECT *, cid || '_' || rdt AS _id FROM {with_nearest_center(VALID_MESSAGES)})"
)
IS_LATEST = "row_number() OVER (PARTITION BY _id ORDER BY msg_ts DESC, shard DESC, msg_offset DESC) = 1"
LATEST_MESSAGES = f"(SELECT *, count(*) OVER (PARTITION BY _id) AS messages FROM {ENRICHED_MESSAGES} QUALIFY {IS_LATEST})"

USABLE_FLIGHTS = """(
    SELECT * FROM flights
    WHERE carrier || origin || dest || dofw || crsdephour IS NOT NULL AND isfinite(depdelay)
        AND isfinite(crsdeptime) AND isfinite(crsarrtime) AND isfinite(crselapsedtime) AND isfinite(dist))"""
IN_REGION = "lat > 42 AND lat < 50 AND lon > -124 AND lon < -110"


def updated_centers(points: str, centers: str) -> str:
    """Build a subquery that returns the centers after one k-means iteration over ``points``."""
    return f"""(
        SELECT cid, coalesce(mean_lat, clat) AS clat, coalesce(mean_lon, clon) AS clon
        FROM {centers} LEFT JOIN (
            SELECT cid, avg(lat) AS mean_lat, avg(lon) AS mean_lon FROM {with_nearest_center(points, centers)} GROUP BY cid
        ) USING (cid))"""


def category_index(flights: str) -> str:
    """Build a subquery that indexes the values of the five categorical features by descending frequency.

    Each value gets its row count in ``flights`` and its zero-based index in ``idx``.
    """
    return f"""(
        SELECT feature, category, count(*) AS flights,
            row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1 AS idx
        FROM (
            SELECT unnest(['carrier', 'origin', 'dest', 'dofw', 'orig_dest']) AS feature,
                unnest([carrier, origin, dest, dofw::VARCHAR, origin || '_' || dest]) AS category
            FROM {flights})
        WHERE category IS NOT NULL
        GROUP BY feature, category)"""
