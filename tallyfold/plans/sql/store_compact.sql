SELECT project_id, bucket_start, geohash, event_type, platform, metric,
    min(min_value) AS min_value, max(max_value) AS max_value,
    CASE WHEN sum(value_count) > 0 THEN sum(sum_value) / sum(value_count) END AS avg_value,
    sum(sum_value) AS sum_value, sum(value_count)::BIGINT AS value_count,
    count(*) AS partial_rows, max(batch_start) AS last_batch
FROM partials GROUP BY ALL
