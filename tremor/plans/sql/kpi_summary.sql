-- KPI tiles: 24 h display window; active swarms with 1 h, 10 events, 50 km cells.
WITH sw AS (
    SELECT CAST(round(CAST(latitude / 0.45 AS DECIMAL(38,10)), 0) AS BIGINT) AS li,
           CAST(round(CAST(longitude / 0.45 AS DECIMAL(38,10)), 0) AS BIGINT) AS lo
    FROM quake_events
    WHERE event_time >= TIMESTAMPTZ '2024-01-30 23:00:00+00'
    GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT count(*)::BIGINT AS event_count, max(magnitude) AS max_magnitude,
       avg(magnitude) AS avg_magnitude, avg(depth_km) AS avg_depth_km,
       (SELECT count(*) FROM sw)::BIGINT AS active_swarms
FROM quake_events
WHERE event_time >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
