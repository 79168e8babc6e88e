-- Events of the week before 2024-01-31 by the last part of their place: the last day against the six days before.
WITH e AS (
  SELECT *, event_time >= TIMESTAMP '2024-01-30 00:00:00' AS recent,
         nullif(trim(regexp_replace(lower(string_split(place, ',')[-1]), '\s+', ' ', 'g')), '') AS region
  FROM quake_events WHERE event_time >= TIMESTAMP '2024-01-24 00:00:00'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY magnitude DESC, event_time, event_id) AS k FROM e
)
SELECT region, count(*) FILTER (recent) AS recent_count, count(*) FILTER (NOT recent) / 6 AS earlier_per_day,
       max(magnitude) AS max_magnitude, max(event_id) FILTER (k = 1) AS main_event_id
FROM ranked GROUP BY region
