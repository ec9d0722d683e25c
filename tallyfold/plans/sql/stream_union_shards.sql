SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS records, count(DISTINCT record_id) AS distinct_records,
    count(DISTINCT shard_id) AS shards, sum(octet_length(payload))::BIGINT AS payload_bytes
FROM stream_records GROUP BY ALL
