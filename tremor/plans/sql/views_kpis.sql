-- Per render: KPI tiles of its display window and its number of swarm cells.
WITH v AS (
    SELECT view_id, viewed_at,
           viewed_at - to_hours(CASE time_window WHEN 'Last 1 hour' THEN 1 WHEN 'Last 6 hours' THEN 6
                                     WHEN 'Last 24 hours' THEN 24 WHEN 'Last 7 days' THEN 168 END) AS lower,
           viewed_at - to_hours(swarm_window_h) AS swarm_lower, swarm_min_events,
           round(swarm_radius_km / 111.0, 3) AS grid
    FROM monitor_views
), k AS (
    SELECT v.view_id, count(e.event_id) AS event_count, max(e.magnitude) AS max_magnitude,
           avg(e.magnitude) AS avg_magnitude, avg(e.depth_km) AS avg_depth_km
    FROM v LEFT JOIN quake_events e ON e.event_time >= v.lower
    GROUP BY v.view_id
), cells AS (
    SELECT v.view_id
    FROM v JOIN quake_events e ON e.event_time >= v.swarm_lower
    GROUP BY v.view_id, v.swarm_min_events,
             CAST(round(CAST(e.latitude / CAST(v.grid AS DOUBLE) AS DECIMAL(38,10)), 0) AS BIGINT),
             CAST(round(CAST(e.longitude / CAST(v.grid AS DOUBLE) AS DECIMAL(38,10)), 0) AS BIGINT)
    HAVING count(*) >= v.swarm_min_events
), s AS (
    SELECT view_id, count(*) AS active_swarms FROM cells GROUP BY view_id
)
SELECT k.view_id, k.event_count::BIGINT AS event_count, k.max_magnitude, k.avg_magnitude, k.avg_depth_km,
       coalesce(s.active_swarms, 0)::BIGINT AS active_swarms
FROM k LEFT JOIN s USING (view_id)
