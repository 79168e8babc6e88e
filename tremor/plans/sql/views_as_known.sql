-- Per render: KPI tiles and swarm cells over the newest version of each event known by then.
WITH r AS (
    SELECT DISTINCT "partition", "offset", value, "timestamp" AS ts FROM quake_messages
), t AS (
    SELECT "partition", "offset", value, ts, try(decode(value)) AS txt FROM r
), j AS (
    SELECT "partition", "offset", value, ts,
           CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j FROM t
), dec AS (
    SELECT "partition", "offset", value, ts,
           CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN j->>'$.event_id' END AS event_id,
           CASE WHEN json_type(j, '$.magnitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.magnitude' AS DOUBLE) END AS magnitude,
           CASE WHEN json_type(j, '$.place') = 'VARCHAR' THEN j->>'$.place' END AS place,
           CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN timezone('UTC', TRY_CAST(j->>'$.event_time' AS TIMESTAMPTZ)) END AS event_time,
           CASE WHEN json_type(j, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.latitude' AS DOUBLE) END AS latitude,
           CASE WHEN json_type(j, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.longitude' AS DOUBLE) END AS longitude,
           CASE WHEN json_type(j, '$.depth_km') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.depth_km' AS DOUBLE) END AS depth_km,
           CASE WHEN json_type(j, '$.alert') = 'VARCHAR' THEN j->>'$.alert' END AS alert,
           CASE WHEN json_type(j, '$.tsunami') = 'BOOLEAN' THEN CAST(j->>'$.tsunami' AS BOOLEAN) END AS tsunami,
           CASE WHEN json_type(j, '$.sig') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.sig' AS INTEGER) END AS sig,
           CASE WHEN json_type(j, '$.mag_type') = 'VARCHAR' THEN j->>'$.mag_type' END AS mag_type,
           CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN j->>'$.title' END AS title
    FROM j
), u AS (
    SELECT * FROM dec WHERE event_id IS NOT NULL AND magnitude IS NOT NULL AND event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, ts ORDER BY "partition" DESC, "offset" DESC) = 1
), v AS (
    SELECT view_id, viewed_at, swarm_min_events, round(swarm_radius_km / 111.0, 3) AS grid, viewed_at - to_hours(swarm_window_h) AS swarm_lower,
           viewed_at - to_hours(CASE time_window WHEN 'Last 1 hour' THEN 1 WHEN 'Last 6 hours' THEN 6
                                     WHEN 'Last 24 hours' THEN 24 WHEN 'Last 7 days' THEN 168 END) AS lower
    FROM monitor_views
), known AS (
    SELECT event_id, ts, "partition" AS p, "offset" AS o, magnitude, event_time, latitude, longitude, depth_km FROM u
    UNION ALL
    SELECT event_id, ingested_at, -1, -1, magnitude, event_time, latitude, longitude, depth_km FROM quake_events
), seen AS (
    SELECT v.*, k.* FROM v JOIN known k ON k.ts IS NULL OR k.ts <= v.viewed_at
    QUALIFY row_number() OVER (PARTITION BY view_id, event_id ORDER BY p >= 0 DESC, ts DESC, p DESC, o DESC) = 1
), k AS (
    SELECT v.view_id, count(e.event_id) AS event_count, max(e.magnitude) AS max_magnitude,
           avg(e.magnitude) AS avg_magnitude, avg(e.depth_km) AS avg_depth_km
    FROM v LEFT JOIN seen e ON e.view_id = v.view_id AND e.event_time >= v.lower GROUP BY v.view_id
), cells AS (
    SELECT view_id FROM seen WHERE event_time >= swarm_lower
    GROUP BY view_id, swarm_min_events, CAST(round(CAST(latitude / CAST(grid AS DOUBLE) AS DECIMAL(38,10)), 0) AS BIGINT),
             CAST(round(CAST(longitude / CAST(grid AS DOUBLE) AS DECIMAL(38,10)), 0) AS BIGINT)
    HAVING count(*) >= swarm_min_events
), s AS (
    SELECT view_id, count(*) AS active_swarms FROM cells GROUP BY view_id
)
SELECT k.*, coalesce(s.active_swarms, 0) AS active_swarms FROM k LEFT JOIN s USING (view_id)
