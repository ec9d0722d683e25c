SELECT project_id, bucket_start, left(cell, 6) AS geohash, event_type, platform,
    min(latency) AS min_latency, max(latency) AS max_latency, avg(latency) AS avg_latency,
    sum(latency)::BIGINT AS sum_latency, count(latency) AS count_latency,
    min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS avg_value,
    sum(amount) AS sum_value, count(amount) AS count_value,
    count(DISTINCT user_id) AS users, count(DISTINCT target_id) AS targets
FROM located WHERE configured AND event_time IS NOT NULL
GROUP BY ALL
