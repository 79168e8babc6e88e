-- Arrivals with which exactly 10 events of the last hour count in their 50 km cell, each compared with all before it.
WITH j AS (
  SELECT "timestamp", "partition", "offset", CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM (SELECT *, try(decode(value)) AS txt FROM quake_messages)
), dec AS (
  SELECT "timestamp", "partition", "offset",
         CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN j->>'$.event_id' END AS event_id,
         CASE WHEN json_type(j, '$.magnitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.magnitude' AS DOUBLE) END AS magnitude,
         CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN timezone('UTC', TRY_CAST(j->>'$.event_time' AS TIMESTAMPTZ)) END AS event_time,
         CASE WHEN json_type(j, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.latitude' AS DOUBLE) END AS latitude,
         CASE WHEN json_type(j, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.longitude' AS DOUBLE) END AS longitude
  FROM j
), first AS (
  SELECT *, CAST("timestamp" AS TIMESTAMP) AS t,
         CAST(round(CAST(latitude / 0.45 AS DECIMAL(38,10)), 0) AS BIGINT) AS y,
         CAST(round(CAST(longitude / 0.45 AS DECIMAL(38,10)), 0) AS BIGINT) AS x
  FROM dec WHERE event_id IS NOT NULL AND magnitude IS NOT NULL AND event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "timestamp", "partition", "offset") = 1
)
SELECT a.event_id, any_value(a.t) AS raised_at, any_value(a.y) AS lat_index, any_value(a.x) AS lon_index,
       min(b.event_time) AS started_at, max(b.magnitude) AS max_magnitude
FROM first a JOIN first b ON a.y = b.y AND a.x = b.x AND (b.t, b."partition", b."offset") <= (a.t, a."partition", a."offset")
     AND b.event_time >= a.t - INTERVAL 1 HOUR
WHERE a.event_time >= a.t - INTERVAL 1 HOUR
GROUP BY a.event_id HAVING count(*) = 10
