-- Per render: swarm cells for its swarm look-back, minimum events and cell size.
WITH v AS (
    SELECT view_id, viewed_at - to_hours(swarm_window_h) AS lower, swarm_min_events,
           swarm_radius_km, round(swarm_radius_km / 111.0, 3) AS grid
    FROM monitor_views
), c AS (
    SELECT v.view_id, v.grid, v.swarm_min_events, v.swarm_radius_km,
           CAST(round(CAST(e.latitude / CAST(v.grid AS DOUBLE) AS DECIMAL(38,10)), 0) AS BIGINT) AS li,
           CAST(round(CAST(e.longitude / CAST(v.grid AS DOUBLE) AS DECIMAL(38,10)), 0) AS BIGINT) AS lo,
           CAST(round(CAST(e.magnitude AS DECIMAL(18,6)) * 1000000) AS BIGINT) AS mm,
           epoch_us(e.event_time) AS us
    FROM v JOIN quake_events e ON e.event_time >= v.lower
), g AS (
    SELECT view_id, grid, swarm_radius_km, li, lo, count(*) AS c, max(mm) AS mx, sum(mm)::HUGEINT AS s,
           min(us) AS t0, max(us) AS t1
    FROM c GROUP BY view_id, grid, swarm_radius_km, swarm_min_events, li, lo
    HAVING count(*) >= swarm_min_events
), r AS (
    SELECT view_id,
           CAST(CAST(li AS DECIMAL(20,0)) * grid AS DOUBLE) AS latitude,
           CAST(CAST(lo AS DECIMAL(20,0)) * grid AS DOUBLE) AS longitude,
           c::BIGINT AS event_count,
           CAST(round(CAST(mx AS DECIMAL(20,0)) / 1000000, 1) AS DOUBLE) AS max_magnitude,
           CAST(sign(s) * ((2 * abs(s) + c * 100000) // (2 * c * 100000)) AS DOUBLE) / 10 AS avg_magnitude,
           ((t1 - t0 + 30000000) // 60000000)::BIGINT AS duration_minutes,
           (swarm_radius_km * 1000)::BIGINT AS zone_radius_m
    FROM g
)
SELECT view_id, row_number() OVER (PARTITION BY view_id ORDER BY event_count DESC, latitude, longitude)::BIGINT AS rank,
       latitude, longitude, event_count, max_magnitude, avg_magnitude, duration_minutes, zone_radius_m
FROM r
