-- Per magnitude type (trimmed, lower-cased): Mc by maximum curvature over 0.1 bins.
WITH b AS (
    SELECT lower(trim(mag_type)) AS mag_type, magnitude,
           CAST(round(CAST(magnitude AS DECIMAL(18,6)) * 1000000) AS BIGINT) AS mm
    FROM quake_events WHERE magnitude IS NOT NULL
), t AS (
    SELECT mag_type, (mm - (((mm % 100000) + 100000) % 100000)) // 100000 AS bin, magnitude FROM b
), c AS (
    SELECT mag_type, bin, count(*) AS n FROM t GROUP BY mag_type, bin
), r AS (
    SELECT *, row_number() OVER (PARTITION BY mag_type ORDER BY n DESC, bin ASC) AS k FROM c
)
SELECT r.mag_type, s.events::BIGINT AS events, CAST(r.bin AS DOUBLE) / 10 AS mc, r.n::BIGINT AS mc_events,
       s.max_magnitude
FROM r JOIN (SELECT mag_type, count(*) AS events, max(magnitude) AS max_magnitude FROM t GROUP BY mag_type) s
  ON r.mag_type IS NOT DISTINCT FROM s.mag_type
WHERE r.k = 1
