-- Per feed id carried by several distinct snapshots: how its version changed.
WITH s AS (
    SELECT DISTINCT snapshot_id, fetched_at, body FROM feed_snapshots
), d AS (
    SELECT snapshot_id, fetched_at, CAST(json_extract(body, '$.features') AS JSON[]) AS feats
    FROM s WHERE json_valid(body) AND json_type(body, '$.features') = 'ARRAY'
), f AS (
    SELECT snapshot_id, fetched_at, unnest(range(len(feats)))::INTEGER AS position, unnest(feats) AS j FROM d
), flat AS (
    SELECT snapshot_id, fetched_at, position,
           CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN j->>'$.id' END AS event_id,
           CASE WHEN json_type(j, '$.properties.mag') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(j->>'$.properties.mag' AS DOUBLE) END AS magnitude,
           CASE WHEN json_type(j, '$.properties.time') IN ('UBIGINT', 'BIGINT')
                THEN epoch_ms(CAST(j->>'$.properties.time' AS BIGINT)) END AS event_time
    FROM f
), o AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at, snapshot_id, position) AS a,
              row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, snapshot_id DESC, position DESC) AS z
    FROM flat WHERE event_id IS NOT NULL
), g AS (
    SELECT event_id, count(*) AS occurrences, count(DISTINCT snapshot_id) AS snapshots,
           count(DISTINCT coalesce(CAST(magnitude AS VARCHAR), 'null')) AS distinct_magnitudes,
           (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000.0 AS time_shift_s
    FROM o GROUP BY event_id
)
SELECT g.event_id, g.occurrences::BIGINT AS occurrences, g.snapshots::BIGINT AS snapshots,
       g.distinct_magnitudes::BIGINT AS distinct_magnitudes,
       f.magnitude AS first_magnitude, l.magnitude AS last_magnitude, CAST(g.time_shift_s AS DOUBLE) AS time_shift_s
FROM g JOIN o f ON f.event_id = g.event_id AND f.a = 1 JOIN o l ON l.event_id = g.event_id AND l.z = 1
WHERE g.snapshots >= 2
