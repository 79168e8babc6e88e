-- The 100 newest events of the 24 h window.
SELECT rank, event_id, strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') AS time_label,
       magnitude, depth_km, place, tsunami
FROM (
    SELECT *, row_number() OVER (ORDER BY event_time DESC, event_id ASC)::BIGINT AS rank
    FROM quake_events
    WHERE event_time >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
)
WHERE rank <= 100
