WITH measured AS (
    SELECT project_id, bucket_start, event_type, 'Latency' AS metric, latency::DOUBLE AS number FROM feed
    UNION ALL SELECT project_id, bucket_start, event_type, 'Value', amount FROM feed
    UNION ALL SELECT project_id, bucket_start, event_type, 'Metadata_' || meta_key, number
    FROM feed JOIN metadata_values USING (event_id)
    WINDOW whole_key AS (PARTITION BY project_id, meta_key)
    QUALIFY count(number) OVER whole_key = count(meta_value) OVER whole_key
)
SELECT project_id, bucket_start, event_type, metric, min(number) AS min_value, max(number) AS max_value,
    avg(number) AS avg_value, sum(number) AS sum_value, count(*) AS value_count
FROM measured WHERE project_id IS NOT NULL AND bucket_start IS NOT NULL AND number IS NOT NULL
GROUP BY ALL
