WITH counted AS (
    SELECT *, date_trunc('hour', arrived_at) AS hour_start, date_trunc('second', arrived_at) AS second_start,
        count(*) OVER (PARTITION BY shard_id, date_trunc('second', arrived_at)) AS in_second,
        count(*) OVER (PARTITION BY shard_id, date_trunc('hour', arrived_at), partition_key) AS of_sender
    FROM stream_records
)
SELECT shard_id, hour_start, count(*) AS records, sum(octet_length(payload))::BIGINT AS payload_bytes,
    max(in_second) AS peak_per_second, count(DISTINCT second_start) FILTER (in_second > 90) AS seconds_over_cap,
    first(partition_key ORDER BY of_sender DESC, partition_key) AS top_key, max(of_sender) AS top_key_records
FROM counted GROUP BY ALL
