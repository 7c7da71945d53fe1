"""DuckDB reference queries for the flight plans."""

from wayline.plans.shared_sql import USABLE_FLIGHTS, category_index, finite

TOP_DELAYED_ROUTES = """
    SELECT (row_number() OVER (ORDER BY delayed_flights DESC, orig_dest NULLS LAST))::INTEGER AS pos, *
    FROM (
        SELECT origin || '_' || dest AS orig_dest, count(*) AS delayed_flights
        FROM flights WHERE isfinite(depdelay) AND depdelay > 40 GROUP BY ALL)
    QUALIFY pos <= 5
"""

FLIGHT_NUMERIC_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
        min(x) AS min_value, max(x) AS max_value
    FROM (SELECT {finite(name)} AS x FROM flights)
    """ for name in ("dist", "depdelay", "arrdelay", "crselapsedtime"))

DELAY_CLASS_COUNTS = f"""
    SELECT (delay >= 15)::INTEGER AS delayed, (delay >= 40)::INTEGER AS label, count(*) AS flights,
        count(*) / (SELECT count(*) FROM flights) AS share
    FROM (SELECT {finite("depdelay")} AS delay FROM flights)
    GROUP BY delayed, label
"""

FLIGHT_CATEGORY_INDEX = f"SELECT * FROM {category_index('flights')}"

FLIGHT_FEATURE_VECTORS = f"""
    WITH used AS {USABLE_FLIGHTS}, codes AS {category_index("used")}
    SELECT _id, (depdelay >= 40)::INTEGER AS label,
        [c.idx, d.idx, o.idx, w.idx, r.idx, crsdephour, crsdeptime, crsarrtime, crselapsedtime, dist] AS features
    FROM used
    JOIN codes c ON c.feature = 'carrier' AND c.category = carrier
    JOIN codes d ON d.feature = 'dest' AND d.category = dest
    JOIN codes o ON o.feature = 'origin' AND o.category = origin
    JOIN codes w ON w.feature = 'dofw' AND w.category = dofw::VARCHAR
    JOIN codes r ON r.feature = 'orig_dest' AND r.category = origin || '_' || dest
"""

FOREST_GRID_CHECK = f"""
    SELECT feature, max_bins, count(category) AS categories, count(category) <= max_bins AS fits,
        coalesce(sum(flights) FILTER (idx >= max_bins), 0)::BIGINT AS overflow_rows
    FROM (
        SELECT feature, unnest([100, 200]) AS max_bins
        FROM (SELECT unnest(['carrier', 'origin', 'dest', 'dofw', 'orig_dest']) AS feature))
    LEFT JOIN {category_index("flights")} USING (feature)
    GROUP BY feature, max_bins
"""
