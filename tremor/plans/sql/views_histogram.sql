-- Per render: magnitude histogram of its display window (about 28 bins, units of 1e-8).
WITH v AS (
    SELECT view_id, viewed_at - to_hours(CASE time_window WHEN 'Last 1 hour' THEN 1 WHEN 'Last 6 hours' THEN 6
                                              WHEN 'Last 24 hours' THEN 24 WHEN 'Last 7 days' THEN 168 END) AS lower
    FROM monitor_views
), w AS (
    SELECT v.view_id, CAST(round(CAST(e.magnitude AS DECIMAL(18,6)) * 1000000) AS BIGINT) * 100 AS u
    FROM v JOIN quake_events e ON e.event_time >= v.lower
    WHERE e.magnitude IS NOT NULL
), s AS (
    SELECT view_id, min(u) AS lo, max(u) AS hi FROM w GROUP BY view_id
), cand AS (
    SELECT m * CAST(pow(10, k) AS BIGINT) AS c
    FROM (VALUES (1), (2), (5)) AS a(m), range(0, 18) AS b(k)
), width AS (
    SELECT view_id, CASE WHEN hi = lo THEN 10000000
                         ELSE (SELECT min(c) FROM cand WHERE c::HUGEINT * 28 >= hi - lo) END AS wd
    FROM s
), b AS (
    SELECT w.view_id, (u - (((u % wd) + wd) % wd)) // wd AS bin, wd FROM w JOIN width USING (view_id)
)
SELECT view_id, CAST(bin * wd AS DOUBLE) / 100000000 AS bin_start,
       CAST((bin + 1) * wd AS DOUBLE) / 100000000 AS bin_end, count(*)::BIGINT AS event_count
FROM b GROUP BY view_id, bin, wd
