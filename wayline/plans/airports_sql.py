"""DuckDB reference queries for the graph plans."""

from wayline.plans.shared_sql import VALID_FLIGHT_LINES, finite


def _edges(flights: str) -> str:
    return f"""(
        SELECT origin AS src, dest AS dst, crsdephour, {finite("depdelay")} AS delay, {finite("dist")} AS dist,
            origin IN (SELECT id FROM airports) AND dest IN (SELECT id FROM airports) AS is_listed
        FROM {flights} WHERE origin IS NOT NULL AND dest IS NOT NULL)"""


def _degrees(edges: str) -> str:
    return f"""(
        SELECT id, count(*) FILTER (arrives) AS in_degree, count(*) FILTER (NOT arrives) AS out_degree,
            count(*) AS degree
        FROM (SELECT src AS id, false AS arrives FROM {edges} UNION ALL SELECT dst, true FROM {edges})
        GROUP BY id)"""


_EDGES = _edges("flights")
_LISTED_EDGES = f"(SELECT * FROM {_EDGES} WHERE is_listed)"

FLIGHT_GRAPH_JOB = f"""
    WITH edges AS {_edges(VALID_FLIGHT_LINES)}, degrees AS {_degrees("edges")},
    entries (section, key1, key2, amount) AS (
        SELECT 'airports', NULL, NULL, count(*)::DOUBLE FROM airports
        UNION ALL SELECT 'flights', NULL, NULL, count(*) FROM edges
        UNION ALL SELECT 'longest', src, dst, max(dist) FROM edges GROUP BY src, dst
        UNION ALL SELECT 'hour_delay', crsdephour::VARCHAR, NULL, avg(delay) FROM edges
            WHERE crsdephour IS NOT NULL GROUP BY crsdephour
        UNION ALL SELECT 'route_delay', src, dst, avg(delay) FROM edges GROUP BY src, dst
        UNION ALL SELECT 'in_degree', id, NULL, nullif(in_degree, 0) FROM degrees
        UNION ALL SELECT 'out_degree', id, NULL, nullif(out_degree, 0) FROM degrees
        UNION ALL SELECT 'degree', id, NULL, degree FROM degrees
        UNION ALL SELECT 'airport_delay', src, NULL, avg(delay) FROM edges WHERE is_listed GROUP BY src)
    SELECT section, row_number() OVER (
            PARTITION BY section
            ORDER BY amount DESC, CASE WHEN section = 'hour_delay' THEN key1::INTEGER END, key1, key2) AS pos,
        key1, key2, amount
    FROM entries WHERE amount IS NOT NULL
    QUALIFY pos <= CASE WHEN section = 'longest' THEN 4 WHEN section IN ('in_degree', 'out_degree') THEN 3 ELSE pos END
"""

GRAPH_OVERVIEW_JOB = f"""
    SELECT src, dst, count(*) AS edges, count(*) FILTER (dist > 1000) AS long_edges,
        count(*) FILTER (is_listed) AS triplets, max(dist) AS max_dist,
        row_number() OVER (ORDER BY max(dist) DESC NULLS LAST, src, dst) AS pos
    FROM {_EDGES} GROUP BY src, dst
"""

GRAPH_INTEGRITY_CHECK = """
    SELECT problem, subject, count(*) AS edges FROM (
        SELECT 'null_end' AS problem, 'origin' AS subject FROM flights WHERE origin IS NULL
        UNION ALL SELECT 'null_end', 'dest' FROM flights WHERE dest IS NULL
        UNION ALL SELECT 'unlisted_origin', origin FROM flights ANTI JOIN airports ON origin = id
        UNION ALL SELECT 'unlisted_dest', dest FROM flights ANTI JOIN airports ON dest = id
        UNION ALL SELECT 'self_loop', origin FROM flights WHERE origin = dest
        UNION ALL SELECT 'repeated_id', _id FROM flights QUALIFY count(*) OVER (PARTITION BY _id) > 1)
    WHERE subject IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'isolated', id, 0 FROM airports ANTI JOIN (SELECT unnest([origin, dest]) AS id FROM flights) USING (id)
"""

LONG_FLIGHT_EDGES = """
    SELECT _id AS id, origin AS src, dest AS dst, dist, depdelay AS delay
    FROM flights WHERE isfinite(dist) AND dist > 1000
"""

FLIGHT_TRIPLETS = """
    SELECT {'id': a.id, 'city': a.city, 'state': a.state, 'country': a.country} AS src,
        {'id': _id, 'src': origin, 'dst': dest, 'dist': dist, 'delay': depdelay} AS edge,
        {'id': b.id, 'city': b.city, 'state': b.state, 'country': b.country} AS dst
    FROM flights JOIN airports a ON a.id = origin JOIN airports b ON b.id = dest
"""

LONGEST_ROUTES = f"""
    SELECT pos, src, dst, max_dist, a.city AS src_city, b.city AS dst_city
    FROM (
        SELECT (row_number() OVER (ORDER BY max(dist) DESC, src, dst))::INTEGER AS pos, src, dst,
            max(dist) AS max_dist
        FROM {_EDGES} WHERE dist IS NOT NULL GROUP BY src, dst QUALIFY pos <= 4)
    LEFT JOIN airports a ON a.id = src LEFT JOIN airports b ON b.id = dst
"""

ROUTE_AVG_DELAY = f"""
    SELECT src, dst, count(*) AS flights, avg(delay) AS avg_delay,
        row_number() OVER (ORDER BY avg(delay) DESC NULLS LAST, src, dst) AS pos
    FROM {_EDGES} GROUP BY src, dst
"""

HOURLY_AVG_DELAY = f"""
    SELECT crsdephour, count(*) AS flights, avg({finite("depdelay")}) AS avg_delay,
        (row_number() OVER (ORDER BY avg_delay DESC NULLS LAST, crsdephour NULLS LAST))::INTEGER AS pos
    FROM flights GROUP BY crsdephour
"""

AIRPORT_DEGREES = f"""
    SELECT *, row_number() OVER (ORDER BY in_degree DESC, id) AS in_pos,
        row_number() OVER (ORDER BY out_degree DESC, id) AS out_pos,
        row_number() OVER (ORDER BY degree DESC, id) AS degree_pos
    FROM {_degrees(_EDGES)}
"""

AIRPORT_AVG_DELAY = f"""
    SELECT src AS id, count(*) AS messages, avg(delay) AS avgdelay,
        row_number() OVER (ORDER BY avg(delay) DESC, src) AS pos
    FROM {_LISTED_EDGES} WHERE delay IS NOT NULL GROUP BY src
"""

NEIGHBOR_DELAY_EXPOSURE = f"""
    WITH edges AS {_LISTED_EDGES}, own AS (SELECT src AS id, avg(delay) AS own_delay FROM edges GROUP BY src)
    SELECT airport.id, own_delay,
        (SELECT avg(own_delay) FROM edges JOIN own ON own.id = src WHERE dst = airport.id) AS upstream_delay,
        (SELECT avg(own_delay) FROM edges JOIN own ON own.id = dst WHERE src = airport.id) AS downstream_delay
    FROM airports airport LEFT JOIN own USING (id)
"""

STATE_PAIR_TRAFFIC = f"""
    SELECT a.state AS src_state, b.state AS dst_state, count(*) AS flights, count(DISTINCT (src, dst)) AS routes,
        avg(delay) AS avg_delay, max(dist) AS max_dist
    FROM {_EDGES} JOIN airports a ON a.id = src JOIN airports b ON b.id = dst
    GROUP BY ALL
"""

AIRPORT_PAGERANK_ONE_STEP = f"""
    SELECT id, city, 0.15 + 0.85 * coalesce(sum(share), 0) AS pagerank
    FROM airports LEFT JOIN (SELECT dst AS id, 1 / count(*) OVER (PARTITION BY src) AS share FROM {_LISTED_EDGES})
        USING (id)
    GROUP BY id, city
"""

AIRPORT_HOPS_FROM_HUB = f"""
    WITH RECURSIVE edges AS {_LISTED_EDGES},
    hub AS (SELECT id FROM airports LEFT JOIN edges ON id = src GROUP BY id ORDER BY count(src) DESC, id LIMIT 1),
    by_legs (id, legs) USING KEY (id) AS (
        SELECT id, 0 FROM hub
        UNION ALL
        SELECT DISTINCT dst, legs + 1 FROM by_legs JOIN edges ON id = src
        WHERE dst NOT IN (SELECT id FROM recurring.by_legs)),
    by_miles (id, miles) USING KEY (id) AS (
        SELECT id, 0::DOUBLE FROM hub
        UNION ALL
        SELECT dst, min(new.miles + dist)
        FROM by_miles new JOIN edges ON new.id = src LEFT JOIN recurring.by_miles old ON old.id = dst
        WHERE dist >= 0 AND new.miles + dist < coalesce(old.miles, 'inf') GROUP BY dst)
    SELECT id, legs, miles FROM airports LEFT JOIN by_legs USING (id) LEFT JOIN by_miles USING (id)
"""

AIRPORT_COMPONENTS = f"""
    WITH RECURSIVE links AS (SELECT src, dst FROM {_LISTED_EDGES} UNION SELECT dst, src FROM {_LISTED_EDGES}),
    reached (id, other) AS (SELECT id, id FROM airports UNION SELECT id, dst FROM reached JOIN links ON other = src)
    SELECT id, min(other) AS component, count(*) AS component_size FROM reached GROUP BY id
"""

AIRPORT_ONE_STOP_CONNECTIONS = """
    WITH routes AS (
        SELECT origin, dest, min(dist) FILTER (isfinite(dist) AND dist >= 0) AS miles FROM flights
        WHERE origin != dest AND origin IN (SELECT id FROM airports) AND dest IN (SELECT id FROM airports)
        GROUP BY ALL),
    connections AS (
        SELECT one.origin AS src, two.dest AS dst, one.dest AS stop, one.miles + two.miles AS miles
        FROM routes one JOIN routes two ON one.dest = two.origin AND one.origin != two.dest)
    SELECT src, dst, count(*) AS stops, first(stop ORDER BY miles, stop) FILTER (miles IS NOT NULL) AS best_stop,
        min(miles) AS miles
    FROM connections ANTI JOIN routes ON src = origin AND dst = dest GROUP BY src, dst
"""
