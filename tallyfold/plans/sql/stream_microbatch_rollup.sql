SELECT project_id, batch_start, bucket_start, event_type, count(*) AS events,
    min(latency) AS min_latency, max(latency) AS max_latency, avg(latency) AS avg_latency,
    sum(latency)::BIGINT AS sum_latency, count(latency) AS count_latency
FROM feed WHERE configured AND event_time IS NOT NULL
GROUP BY ALL
