-- Every event's strongest covering event (all pairs compared), and where the chain of parents ends.
WITH RECURSIVE ranked AS (
  SELECT event_id, magnitude AS m, epoch_us(event_time) AS t, radians(latitude) AS lat, radians(longitude) AS lon,
         row_number() OVER (ORDER BY magnitude DESC, event_time, event_id) AS r,
         pow(10, 0.1238 * magnitude + 0.983) AS km,
         86400e6 * pow(10, CASE WHEN magnitude >= 6.5 THEN 0.032 * magnitude + 2.7389 ELSE 0.5409 * magnitude - 0.547 END) AS span
  FROM quake_events
), pair AS (
  SELECT b.r, a.r AS p, a.km,
         2 * 6371 * asin(sqrt(least(1, pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS d
  FROM ranked a JOIN ranked b ON a.r < b.r AND b.t >= a.t AND b.t <= a.t + a.span
), parent AS (
  SELECT r, min(p) AS p, arg_min(d, p) AS d FROM pair WHERE d <= km GROUP BY r
), up AS (
  SELECT r, r AS top FROM ranked
  UNION ALL
  SELECT up.r, parent.p FROM up JOIN parent ON parent.r = up.top
), main AS (
  SELECT r, min(top) AS top FROM up GROUP BY r
)
SELECT e.event_id, a.event_id AS parent_id, s.event_id AS mainshock_id, parent.d AS distance_km
FROM ranked e JOIN main USING (r) JOIN ranked s ON s.r = main.top LEFT JOIN parent ON parent.r = e.r LEFT JOIN ranked a ON a.r = parent.p
