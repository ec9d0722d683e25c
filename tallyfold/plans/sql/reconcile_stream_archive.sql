SELECT coalesce(s.shard_id, a.shard_id) AS shard_id,
    date_trunc('hour', coalesce(s.arrived_at, a.arrived_at)) AS hour_start,
    count(*) FILTER (s.payload = a.payload) AS same_payload, count(*) FILTER (s.payload != a.payload) AS other_payload,
    count(*) FILTER (a.payload IS NULL) AS only_stream, count(*) FILTER (s.payload IS NULL) AS only_archive
FROM (SELECT DISTINCT * FROM stream_records) AS s
FULL JOIN (SELECT DISTINCT * FROM archive_records) AS a USING (record_id)
WHERE a.payload IS NOT NULL OR s.arrived_at
    BETWEEN (SELECT min(arrived_at) FROM archive_records) AND (SELECT max(arrived_at) FROM archive_records)
GROUP BY ALL
