SELECT project_id, CASE WHEN age < 2 THEN 'five_minutes' WHEN age <= 6 THEN 'hour' ELSE 'day' END AS grain,
    CASE WHEN age < 2 THEN bucket_start WHEN age <= 6 THEN date_trunc('hour', bucket_start)
        ELSE date_trunc('day', bucket_start) END AS period_start,
    left(geohash, CASE WHEN age < 2 THEN 6 WHEN age <= 6 THEN 4 ELSE 2 END) AS geohash, metric,
    min(min_value) AS min_value, max(max_value) AS max_value,
    CASE WHEN sum(value_count) > 0 THEN sum(sum_value) / sum(value_count) END AS avg_value,
    sum(sum_value) AS sum_value, sum(value_count)::BIGINT AS value_count
FROM (SELECT *, (max(batch_start) OVER ())::DATE - bucket_start::DATE AS age FROM partials)
GROUP BY ALL
