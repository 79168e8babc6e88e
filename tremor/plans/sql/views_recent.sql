-- Per render: the 100 newest events of its display window.
WITH v AS (
    SELECT view_id, viewed_at - to_hours(CASE time_window WHEN 'Last 1 hour' THEN 1 WHEN 'Last 6 hours' THEN 6
                                              WHEN 'Last 24 hours' THEN 24 WHEN 'Last 7 days' THEN 168 END) AS lower
    FROM monitor_views
), r AS (
    SELECT v.view_id, e.*,
           row_number() OVER (PARTITION BY v.view_id ORDER BY e.event_time DESC, e.event_id) AS rank
    FROM v JOIN quake_events e ON e.event_time >= v.lower
)
SELECT view_id, rank::BIGINT AS rank, event_id,
       strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') AS time_label,
       magnitude, depth_km, place, tsunami
FROM r WHERE rank <= 100
