-- Every feature of each distinct, valid snapshot, flattened to the event fields.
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
           CASE WHEN json_type(j, '$.properties.place') = 'VARCHAR' THEN j->>'$.properties.place' END AS place,
           CASE WHEN json_type(j, '$.properties.time') IN ('UBIGINT', 'BIGINT')
                THEN epoch_ms(CAST(j->>'$.properties.time' AS BIGINT)) END AS event_time,
           CASE WHEN json_array_length(j, '$.geometry.coordinates') = 3
                THEN CAST(j->>'$.geometry.coordinates[1]' AS DOUBLE) END AS latitude,
           CASE WHEN json_array_length(j, '$.geometry.coordinates') = 3
                THEN CAST(j->>'$.geometry.coordinates[0]' AS DOUBLE) END AS longitude,
           CASE WHEN json_array_length(j, '$.geometry.coordinates') = 3
                THEN CAST(j->>'$.geometry.coordinates[2]' AS DOUBLE) END AS depth_km,
           CASE WHEN json_type(j, '$.properties.alert') = 'VARCHAR' THEN j->>'$.properties.alert' END AS alert,
           coalesce(CASE WHEN json_type(j, '$.properties.tsunami') IN ('UBIGINT', 'BIGINT')
                         THEN CAST(j->>'$.properties.tsunami' AS BIGINT) <> 0 END, false) AS tsunami,
           CASE WHEN json_type(j, '$.properties.sig') IN ('UBIGINT', 'BIGINT')
                THEN CAST(j->>'$.properties.sig' AS INTEGER) END AS sig,
           CASE WHEN json_type(j, '$.properties.magType') = 'VARCHAR' THEN j->>'$.properties.magType' END AS mag_type,
           CASE WHEN json_type(j, '$.properties.title') = 'VARCHAR' THEN j->>'$.properties.title' END AS title
    FROM f
)
SELECT snapshot_id, position, event_id, magnitude, place, event_time, latitude, longitude, depth_km, alert, tsunami, sig, mag_type, title FROM flat
