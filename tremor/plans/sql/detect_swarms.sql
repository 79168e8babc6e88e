-- Swarm cells: 1 h look-back, at least 10 events, 50 km cells (grid 0.45).
WITH w AS (
    SELECT CAST(round(CAST(latitude / 0.45 AS DECIMAL(38,10)), 0) AS BIGINT) AS li,
           CAST(round(CAST(longitude / 0.45 AS DECIMAL(38,10)), 0) AS BIGINT) AS lo,
           CAST(round(CAST(magnitude AS DECIMAL(18,6)) * 1000000) AS BIGINT) AS mm,
           epoch_us(event_time) AS us
    FROM quake_events
    WHERE event_time >= TIMESTAMPTZ '2024-01-30 23:00:00+00'
), g AS (
    SELECT li, lo, count(*) AS c, max(mm) AS mx, sum(mm)::HUGEINT AS s, min(us) AS t0, max(us) AS t1
    FROM w GROUP BY li, lo HAVING count(*) >= 10
)
SELECT CAST(CAST(li AS DECIMAL(20,0)) * 0.450 AS DOUBLE) AS latitude,
       CAST(CAST(lo AS DECIMAL(20,0)) * 0.450 AS DOUBLE) AS longitude,
       c::BIGINT AS event_count,
       CAST(round(CAST(mx AS DECIMAL(20,0)) / 1000000, 1) AS DOUBLE) AS max_magnitude,
       CAST(sign(s) * ((2 * abs(s) + c * 100000) // (2 * c * 100000)) AS DOUBLE) / 10 AS avg_magnitude,
       ((t1 - t0 + 30000000) // 60000000)::BIGINT AS duration_minutes
FROM g
