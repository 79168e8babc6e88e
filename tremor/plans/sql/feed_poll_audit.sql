-- Per distinct snapshot: features, ids seen for the first time, running total of ids.
WITH s AS (
    SELECT DISTINCT snapshot_id, fetched_at, body FROM feed_snapshots
), d AS (
    SELECT snapshot_id, fetched_at, json_valid(body) AS parsed,
           CASE WHEN json_valid(body) AND json_type(body, '$.features') = 'ARRAY'
                THEN CAST(json_extract(body, '$.features') AS JSON[]) END AS feats
    FROM s
), seq AS (
    SELECT snapshot_id, fetched_at, parsed, coalesce(len(feats), 0)::INTEGER AS features,
           row_number() OVER (ORDER BY fetched_at, snapshot_id)::BIGINT AS poll_seq
    FROM d
), ids AS (
    SELECT snapshot_id, CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN j->>'$.id' END AS event_id
    FROM (SELECT snapshot_id, unnest(feats) AS j FROM d WHERE feats IS NOT NULL)
), firsts AS (
    SELECT event_id, min(poll_seq) AS poll_seq
    FROM ids JOIN seq USING (snapshot_id) WHERE event_id IS NOT NULL GROUP BY event_id
), n AS (
    SELECT poll_seq, count(*) AS new_ids FROM firsts GROUP BY poll_seq
)
SELECT snapshot_id, seq.poll_seq, fetched_at, parsed, features,
       coalesce(n.new_ids, 0)::BIGINT AS new_ids,
       sum(coalesce(n.new_ids, 0)) OVER (ORDER BY seq.poll_seq)::BIGINT AS seen_total
FROM seq LEFT JOIN n USING (poll_seq)
