-- Hourly events and strongest magnitude of each swarm cell (24 h, at least 3 events, 50 km cells).
WITH w AS (
    SELECT CAST(round(CAST(latitude / 0.45 AS DECIMAL(38,10)), 0) AS BIGINT) AS li,
           CAST(round(CAST(longitude / 0.45 AS DECIMAL(38,10)), 0) AS BIGINT) AS lo,
           magnitude, event_time
    FROM quake_events
    WHERE event_time >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
), cells AS (
    SELECT li, lo FROM w GROUP BY li, lo HAVING count(*) >= 3
)
SELECT CAST(CAST(li AS DECIMAL(20,0)) * 0.450 AS DOUBLE) AS latitude,
       CAST(CAST(lo AS DECIMAL(20,0)) * 0.450 AS DOUBLE) AS longitude,
       make_timestamp(CAST(floor(epoch_us(event_time) / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
       count(*)::BIGINT AS event_count, max(magnitude) AS max_magnitude
FROM w JOIN cells USING (li, lo)
GROUP BY li, lo, CAST(floor(epoch_us(event_time) / 3600000000) AS BIGINT)
