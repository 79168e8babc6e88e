-- Display window (24 h before 2024-01-31 00:00 UTC, no upper bound), newest first.
SELECT row_number() OVER (ORDER BY event_time DESC, event_id ASC)::BIGINT AS rank,
       event_id, magnitude, place, timezone('UTC', event_time) AS event_time,
       latitude, longitude, depth_km, tsunami, title
FROM quake_events
WHERE event_time >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
