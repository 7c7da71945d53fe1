"""DuckDB reference queries for the fire plans."""

from wayline.plans.shared_sql import (
    IN_REGION,
    finite,
    updated_centers,
    with_nearest_center,
)

_REGION_DETECTIONS = f"(SELECT * FROM fire_detections WHERE {IN_REGION})"

FIRE_REGION_FILTER = f"SELECT * FROM {_REGION_DETECTIONS}"

FIRE_NEAREST_CENTER = f"SELECT fire_id, lat, lon, cid, clat, clon, sq_dist FROM {with_nearest_center(_REGION_DETECTIONS, 'fire_centers')}"

FIRE_CLUSTER_SEASONS = f"""
    SELECT *, (row_number() OVER (PARTITION BY season ORDER BY detections DESC, cid))::INTEGER AS pos
    FROM (
        SELECT cid, year(fire_date)::INTEGER AS season, count(*) AS detections,
            count(DISTINCT {finite("firenum")}) AS fires, count(DISTINCT fire_date::DATE) AS active_days,
            sum({finite("frp")}) AS total_frp
        FROM {with_nearest_center(_REGION_DETECTIONS, "fire_centers")} WHERE fire_date IS NOT NULL GROUP BY cid, season)
"""

_ITERATION_CTES = ", ".join(
    f"after{i + 1} AS MATERIALIZED {updated_centers(_REGION_DETECTIONS, f'after{i}')}"
    for i in range(5)
)
FIRE_KMEANS_FIVE_ITERATIONS = f"""
    WITH after0 AS (SELECT * FROM fire_centers), {_ITERATION_CTES}
    SELECT cid, c.clat, c.clon, count(lat) AS detections
    FROM after5 c LEFT JOIN {with_nearest_center(_REGION_DETECTIONS, "after5")} USING (cid)
    GROUP BY ALL
"""
