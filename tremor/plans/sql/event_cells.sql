-- Every stored event with its 50 km swarm cell (grid 0.45).
SELECT event_id,
       CAST(round(CAST(latitude / 0.45 AS DECIMAL(38,10)), 0) AS BIGINT) AS lat_index,
       CAST(round(CAST(longitude / 0.45 AS DECIMAL(38,10)), 0) AS BIGINT) AS lon_index,
       CAST(CAST(round(CAST(latitude / 0.45 AS DECIMAL(38,10)), 0) AS DECIMAL(20,0)) * 0.450 AS DOUBLE) AS cell_latitude,
       CAST(CAST(round(CAST(longitude / 0.45 AS DECIMAL(38,10)), 0) AS DECIMAL(20,0)) * 0.450 AS DOUBLE) AS cell_longitude
FROM quake_events
