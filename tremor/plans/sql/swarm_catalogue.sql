-- Swarms over neighbouring dense cell-hours (50 km cells, 10 events), by what each can reach.
WITH RECURSIVE tagged AS (
  SELECT *, epoch_us(event_time) // 3600000000 AS h,
         CAST(round(CAST(latitude / 0.45 AS DECIMAL(38,10)), 0) AS BIGINT) AS y,
         CAST(round(CAST(longitude / 0.45 AS DECIMAL(38,10)), 0) AS BIGINT) AS x
  FROM quake_events
), dense AS (
  SELECT h, y, x, row_number() OVER (ORDER BY h, y, x) AS n FROM tagged GROUP BY h, y, x HAVING count(*) >= 10
), reach AS (
  SELECT n, n AS m, h, y, x FROM dense
  UNION
  SELECT r.n, d.n, d.h, d.y, d.x FROM reach r JOIN dense d ON abs(r.h - d.h) <= 1 AND abs(r.y - d.y) <= 1 AND abs(r.x - d.x) <= 1
), swarm AS (
  SELECT m, min(n) AS s FROM reach GROUP BY m
), member AS (
  SELECT s, t.*, row_number() OVER (PARTITION BY s ORDER BY magnitude DESC, event_time, event_id) AS k
  FROM tagged t JOIN dense USING (h, y, x) JOIN swarm ON m = n
)
SELECT max(CASE WHEN k = 1 THEN event_id END) AS main_event_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(DISTINCT (y, x)) AS cell_count, count(*) AS event_count, max(magnitude) AS max_magnitude,
       max(CASE WHEN k = 1 THEN latitude END) AS latitude, max(CASE WHEN k = 1 THEN longitude END) AS longitude
FROM member GROUP BY s
