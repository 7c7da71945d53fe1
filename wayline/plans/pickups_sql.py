"""DuckDB reference queries for the pickup plans."""

from wayline.plans.shared_sql import VALID_MESSAGES, with_nearest_center

_CLUSTERED_PICKUPS = with_nearest_center("pickups")

PICKUP_NEAREST_CENTER = (
    f"SELECT dt, lat, lon, base, cid, clat, clon FROM {_CLUSTERED_PICKUPS}"
)

PICKUPS_BY_CLUSTER = f"""
    SELECT cid, count(*) AS pickups, (row_number() OVER (ORDER BY count(*) DESC, cid))::INTEGER AS pos
    FROM {_CLUSTERED_PICKUPS} GROUP BY cid
"""

PICKUPS_BY_HOUR = """
    SELECT hour(dt)::INTEGER AS hr, count(*) AS ct FROM pickups WHERE isfinite(lat) AND isfinite(lon) GROUP BY hr
"""

TOP_HOUR_CLUSTERS = f"""
    SELECT (row_number() OVER (ORDER BY pickups DESC, hr, cid))::INTEGER AS pos, *
    FROM (SELECT hour(dt)::INTEGER AS hr, cid, count(*) AS pickups FROM {_CLUSTERED_PICKUPS} GROUP BY ALL)
    WHERE hr IS NOT NULL
    QUALIFY pos <= 5
"""

RUSH_HOUR_CLUSTERS = f"""
    SELECT CASE WHEN hour(dt) < 12 THEN 'morning' ELSE 'evening' END AS rush, hour(dt)::INTEGER AS hr, cid,
        count(*) AS ct
    FROM {_CLUSTERED_PICKUPS}
    WHERE cid IN (0, 1, 4, 9, 10, 11, 15, 16) AND (hr BETWEEN 6 AND 9 OR hr BETWEEN 16 AND 19)
    GROUP BY ALL
"""

CLUSTER_LEADING_BASES = f"""
    SELECT cid, (row_number() OVER (PARTITION BY cid ORDER BY pickups DESC, base))::INTEGER AS pos, base,
        pickups, share
    FROM (
        SELECT cid, base, count(*) AS pickups, count(*) / sum(count(*)) OVER (PARTITION BY cid) AS share
        FROM {_CLUSTERED_PICKUPS} GROUP BY cid, base)
    WHERE base IS NOT NULL
    QUALIFY pos <= 3
"""

PICKUP_REMOTE_POINTS = f"""
    SELECT cid, (row_number() OVER (PARTITION BY cid ORDER BY sq_dist DESC, lat, lon))::INTEGER AS pos,
        lat, lon, sq_dist, count(*) AS pickups
    FROM {_CLUSTERED_PICKUPS} GROUP BY cid, lat, lon, sq_dist
    QUALIFY pos <= 10
"""

CLUSTER_DEMAND_DRIFT = f"""
    SELECT cid, coalesce(past.n, 0) AS old_n, coalesce(recent.n, 0) AS new_n,
        old_n / sum(past.n) OVER () AS old_share, new_n / sum(recent.n) OVER () AS new_share,
        past.fit AS old_sq_dist, recent.fit AS new_sq_dist
    FROM pickup_centers
    LEFT JOIN (SELECT cid, count(*) AS n, avg(sq_dist) AS fit FROM {_CLUSTERED_PICKUPS} GROUP BY cid) past USING (cid)
    LEFT JOIN (SELECT cid, count(*) AS n, avg(sq_dist) AS fit FROM {with_nearest_center(VALID_MESSAGES)} GROUP BY cid) recent
        USING (cid)
"""

PICKUP_KMEANS_STEP = f"""
    SELECT cid, count(lat) AS pickups, coalesce(sum(sq_dist), 0) AS cost,
        coalesce(avg(lat), c.clat) AS new_clat, coalesce(avg(lon), c.clon) AS new_clon
    FROM pickup_centers c LEFT JOIN {_CLUSTERED_PICKUPS} USING (cid)
    GROUP BY cid, c.clat, c.clon
"""
