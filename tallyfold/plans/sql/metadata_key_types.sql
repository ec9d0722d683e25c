SELECT project_id, meta_key, count(number) AS numeric_values, count(meta_value) - count(number) AS text_values,
    count(*) - count(meta_value) AS null_values, numeric_values > 0 AND text_values = 0 AS is_metric,
    first(meta_value ORDER BY frequency DESC, meta_value) FILTER (meta_value IS NOT NULL AND number IS NULL) AS top_text
FROM (
    SELECT *, count(*) OVER (PARTITION BY project_id, meta_key, meta_value) AS frequency
    FROM app_events JOIN metadata_values USING (event_id) WHERE project_id IS NOT NULL
)
GROUP BY project_id, meta_key
