-- Every version of every event in the topic, with the time it was valid.
WITH r AS (
    SELECT DISTINCT "partition", "offset", value, "timestamp" AS ts FROM quake_messages
), t AS (
    SELECT "partition", "offset", value, ts, try(decode(value)) AS txt FROM r
), j AS (
    SELECT "partition", "offset", value, ts,
           CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j FROM t
), dec AS (
    SELECT "partition", "offset", value, ts,
           CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN j->>'$.event_id' END AS event_id,
           CASE WHEN json_type(j, '$.magnitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.magnitude' AS DOUBLE) END AS magnitude,
           CASE WHEN json_type(j, '$.place') = 'VARCHAR' THEN j->>'$.place' END AS place,
           CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN timezone('UTC', TRY_CAST(j->>'$.event_time' AS TIMESTAMPTZ)) END AS event_time,
           CASE WHEN json_type(j, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.latitude' AS DOUBLE) END AS latitude,
           CASE WHEN json_type(j, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.longitude' AS DOUBLE) END AS longitude,
           CASE WHEN json_type(j, '$.depth_km') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.depth_km' AS DOUBLE) END AS depth_km,
           CASE WHEN json_type(j, '$.alert') = 'VARCHAR' THEN j->>'$.alert' END AS alert,
           CASE WHEN json_type(j, '$.tsunami') = 'BOOLEAN' THEN CAST(j->>'$.tsunami' AS BOOLEAN) END AS tsunami,
           CASE WHEN json_type(j, '$.sig') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.sig' AS INTEGER) END AS sig,
           CASE WHEN json_type(j, '$.mag_type') = 'VARCHAR' THEN j->>'$.mag_type' END AS mag_type,
           CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN j->>'$.title' END AS title
    FROM j
), u AS (
    SELECT * FROM dec WHERE event_id IS NOT NULL AND magnitude IS NOT NULL AND event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, ts ORDER BY "partition" DESC, "offset" DESC) = 1
), p AS (
    SELECT *, row(magnitude, place, event_time, latitude, longitude, depth_km, alert, tsunami, sig, mag_type, title) AS v, lag(row(magnitude, place, event_time, latitude, longitude, depth_km, alert, tsunami, sig, mag_type, title)) OVER w AS before, row_number() OVER w AS k FROM u WINDOW w AS (PARTITION BY event_id ORDER BY ts)
)
SELECT event_id, row_number() OVER w AS version, ts AS valid_from, lead(ts) OVER w AS valid_to,
       magnitude, place, event_time, latitude, longitude, depth_km, alert, tsunami, sig, mag_type, title
FROM p WHERE k = 1 OR v IS DISTINCT FROM before WINDOW w AS (PARTITION BY event_id ORDER BY ts)
