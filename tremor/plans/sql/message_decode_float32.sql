-- Decode with magnitude and position passed through 32-bit floats.
WITH r AS (
    SELECT DISTINCT "partition", "offset", value FROM quake_messages
), t AS (
    SELECT "partition", "offset", value, try(decode(value)) AS txt FROM r
), j AS (
    SELECT "partition", "offset", value,
           CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j FROM t
), dec AS (
    SELECT "partition", "offset", value,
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
)
SELECT "partition", "offset", event_id,
       CAST(CAST(magnitude AS FLOAT) AS DOUBLE) AS magnitude, CAST(CAST(latitude AS FLOAT) AS DOUBLE) AS latitude,
       CAST(CAST(longitude AS FLOAT) AS DOUBLE) AS longitude, CAST(CAST(depth_km AS FLOAT) AS DOUBLE) AS depth_km
FROM dec
