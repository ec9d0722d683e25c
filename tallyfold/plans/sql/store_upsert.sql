WITH arrived AS (
    SELECT project_id, bucket_start, event_type, unnest(['Latency', 'Value']) AS metric,
        unnest([latency::DOUBLE, amount]) AS number
    FROM (SELECT DISTINCT ON (event_id) * FROM feed WHERE configured AND event_time IS NOT NULL)
),
sides AS (
    SELECT project_id, bucket_start, event_type, metric, min_value, max_value, sum_value, value_count, false AS is_new
    FROM partials
    UNION ALL SELECT * EXCLUDE (number), number, number, number, 1, true FROM arrived WHERE number IS NOT NULL
)
SELECT project_id, bucket_start, event_type, metric,
    min(min_value) AS min_value, max(max_value) AS max_value,
    CASE WHEN sum(value_count) > 0 THEN sum(sum_value) / sum(value_count) END AS avg_value,
    sum(sum_value) AS sum_value, sum(value_count)::BIGINT AS value_count,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS outcome
FROM sides GROUP BY ALL
