SELECT min(row_id) AS row_id, project_id, batch_start, bucket_start, metric, value_count, count(*) AS copies
FROM checked_store
GROUP BY project_id, batch_start, bucket_start, geohash, event_type, platform, metric,
    min_value, max_value, avg_value, sum_value, value_count
