-- Globe layer of the 24 h window: band, RGBA colour and marker sizes.
WITH w AS (
    SELECT event_id, latitude, longitude, magnitude, title,
           magnitude IS NULL OR isnan(magnitude) AS unknown
    FROM quake_events
    WHERE event_time >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
)
SELECT event_id, latitude, longitude, magnitude, title,
       CASE WHEN unknown THEN 'grey' WHEN magnitude >= 7 THEN 'purple' WHEN magnitude >= 6 THEN 'red'
            WHEN magnitude >= 5 THEN 'orange' WHEN magnitude >= 4 THEN 'yellow' ELSE 'green' END AS band,
       CASE WHEN unknown THEN 100 WHEN magnitude >= 7 THEN 190 WHEN magnitude >= 6 THEN 215
            WHEN magnitude >= 5 THEN 255 WHEN magnitude >= 4 THEN 250 ELSE 50 END::INTEGER AS color_r,
       CASE WHEN unknown THEN 120 WHEN magnitude >= 7 THEN 0 WHEN magnitude >= 6 THEN 20
            WHEN magnitude >= 5 THEN 115 WHEN magnitude >= 4 THEN 205 ELSE 205 END::INTEGER AS color_g,
       CASE WHEN unknown THEN 145 WHEN magnitude >= 7 THEN 245 WHEN magnitude >= 6 THEN 20
            WHEN magnitude >= 5 THEN 0 WHEN magnitude >= 4 THEN 0 ELSE 110 END::INTEGER AS color_b,
       CASE WHEN unknown THEN 140 WHEN magnitude >= 7 THEN 240 WHEN magnitude >= 6 THEN 235
            WHEN magnitude >= 5 THEN 225 WHEN magnitude >= 4 THEN 210 ELSE 195 END::INTEGER AS color_a,
       CASE WHEN unknown THEN 35000.0 ELSE greatest(35000.0, magnitude * magnitude * 7000.0) END AS radius,
       CASE WHEN unknown THEN 35000.0 ELSE greatest(35000.0, magnitude * magnitude * 7000.0) END * 2.4 AS glow_radius
FROM w
