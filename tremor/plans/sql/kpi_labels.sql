-- KPI tiles as text: 24 h display window; active swarms with 1 h, 10 events, 50 km cells.
WITH sw AS (
    SELECT CAST(round(CAST(latitude / 0.45 AS DECIMAL(38,10)), 0) AS BIGINT) AS li,
           CAST(round(CAST(longitude / 0.45 AS DECIMAL(38,10)), 0) AS BIGINT) AS lo
    FROM quake_events
    WHERE event_time >= TIMESTAMPTZ '2024-01-30 23:00:00+00'
    GROUP BY 1, 2 HAVING count(*) >= 10
), k AS (
    SELECT count(*) AS n, max(magnitude) AS mx, avg(magnitude) AS av, avg(depth_km) AS dp
    FROM quake_events
    WHERE event_time >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
)
SELECT format('{:,}', n) AS total_events,
       'M ' || format('{:.1f}', mx) AS strongest,
       'M ' || format('{:.2f}', av) AS avg_magnitude_label,
       format('{:.1f}', dp) || ' km' AS avg_depth_label,
       (SELECT count(*) FROM sw)::BIGINT AS active_swarms
FROM k
