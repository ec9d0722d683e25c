SELECT record_id, partition_key, arrived_at, octet_length(payload) AS payload_bytes
FROM (SELECT DISTINCT * FROM stream_records)
WINDOW same_sending AS (PARTITION BY partition_key, payload ORDER BY arrived_at, record_id)
QUALIFY coalesce(arrived_at > lag(arrived_at) OVER same_sending + INTERVAL 5 MINUTE, true)
