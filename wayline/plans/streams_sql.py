"""DuckDB batch reference queries for the streaming plans' output tables after the final micro-batch."""

from wayline.plans.shared_sql import (
    DECODED_MESSAGES,
    IN_REGION,
    IS_LATEST,
    LATEST_MESSAGES,
    ENRICHED_MESSAGES,
    VALID_FIRE_LINES,
    VALID_MESSAGES,
    finite,
    updated_centers,
    with_nearest_center,
)

_IS_OLDER = "msg_ts < TIMESTAMP '2025-08-08 00:00:00'"

PICKUP_STREAM_JOB = (
    f"SELECT _id, dt, lat, lon, base, cid, clat, clon FROM {LATEST_MESSAGES}"
)

PICKUP_STREAM_RESTART = (
    f"SELECT _id, dt, shard, msg_offset, messages FROM {LATEST_MESSAGES}"
)

PICKUP_STORE_BACKFILL = f"SELECT _id, dt, lat, lon, base, cid, msg_ts, {_IS_OLDER} AS backfilled FROM {LATEST_MESSAGES}"

STREAM_MODEL_SWAP = f"""
    WITH updated AS MATERIALIZED {updated_centers("pickups", "pickup_centers")}
    SELECT cid || '_' || rdt AS _id, dt, cid, clat, clon, model_version
    FROM (
        SELECT *, 1 AS model_version FROM {with_nearest_center(VALID_MESSAGES)} WHERE {_IS_OLDER}
        UNION ALL SELECT *, 2 FROM {with_nearest_center(VALID_MESSAGES, "updated")} WHERE NOT {_IS_OLDER})
    QUALIFY {IS_LATEST}
"""

STREAM_ENRICHED_PICKUPS = f"SELECT shard, msg_offset, _id, dt, lat, lon, base, cid, clat, clon FROM {ENRICHED_MESSAGES}"

STREAM_MESSAGE_QUARANTINE = f"""
    SELECT shard, msg_offset, msg_ts, reason, octet_length(payload)::INTEGER AS payload_bytes
    FROM {DECODED_MESSAGES} WHERE reason IS NOT NULL
"""

STREAM_OFFSET_GAPS = """
    SELECT shard, msg_offset + 1 AS first_missing,
        lead(msg_offset) OVER (PARTITION BY shard ORDER BY msg_offset) - 1 AS last_missing,
        last_missing - msg_offset AS missing
    FROM pickup_messages QUALIFY missing > 0
"""

STREAM_CLUSTER_HOURLY_COUNTS = f"""
    SELECT cid, date_trunc('hour', dt) AS hour_start, count(*) AS messages,
        count(DISTINCT (dt, lat, lon, base, rdt)) AS pickups
    FROM {ENRICHED_MESSAGES} GROUP BY ALL
"""

STREAM_LIVE_CLUSTER_DEMAND = f"""
    SELECT cid, time_bucket(INTERVAL 10 MINUTES, dt) - to_minutes(back) AS window_start, count(*) AS pickups
    FROM (SELECT *, unnest([0, 10, 20]) AS back FROM {ENRICHED_MESSAGES})
    WHERE dt BETWEEN msg_ts - INTERVAL 10 MINUTES AND msg_ts + INTERVAL 10 MINUTES
    GROUP BY ALL
"""

STREAM_FIRE_FILE_ARRIVALS = f"""
    SELECT cid, count(*) AS detections, max(frp) AS max_frp, max(fire_date) AS last_seen
    FROM {with_nearest_center(VALID_FIRE_LINES, "fire_centers")} WHERE {IN_REGION} GROUP BY cid
"""

STREAM_ROUTE_DELAYS = f"""
    SELECT origin, dest, count(*) AS flights, count(*) FILTER ({finite("depdelay")} > 40) AS over_40,
        avg({finite("depdelay")}) AS avg_delay, max({finite("dist")}) AS max_dist
    FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest
"""
