-- Magnitude histogram of the 24 h window, about 28 bins, in units of 1e-8 magnitude.
WITH w AS (
    SELECT CAST(round(CAST(magnitude AS DECIMAL(18,6)) * 1000000) AS BIGINT) * 100 AS u
    FROM quake_events
    WHERE event_time >= TIMESTAMPTZ '2024-01-30 00:00:00+00' AND magnitude IS NOT NULL
), s AS (
    SELECT min(u) AS lo, max(u) AS hi FROM w
), cand AS (
    SELECT m * CAST(pow(10, k) AS BIGINT) AS c
    FROM (VALUES (1), (2), (5)) AS a(m), range(0, 18) AS b(k)
), width AS (
    SELECT CASE WHEN hi = lo THEN 10000000
                ELSE (SELECT min(c) FROM cand WHERE c::HUGEINT * 28 >= hi - lo) END AS wd
    FROM s
), b AS (
    SELECT (u - (((u % wd) + wd) % wd)) // wd AS bin, wd FROM w, width
)
SELECT CAST(bin * wd AS DOUBLE) / 100000000 AS bin_start,
       CAST((bin + 1) * wd AS DOUBLE) / 100000000 AS bin_end,
       count(*)::BIGINT AS event_count
FROM b GROUP BY bin, wd
