SELECT 'rollup-' || project_id || '-' || strftime(arrival_day, '%Y%m%d') AS target_name,
    count(DISTINCT (batch_start, bucket_start, event_type, platform)) AS documents, count(*) AS events,
    min(bucket_start) AS first_bucket, max(bucket_start) AS last_bucket
FROM feed WHERE configured AND event_time IS NOT NULL
GROUP BY ALL
