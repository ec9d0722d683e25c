WITH entries AS (
    SELECT project_id, unnest(metrics, recursive := true), generate_subscripts(metrics, 1) AS place FROM projects
)
SELECT project_id, coalesce(place, 0)::INT AS metric_position, project_name, field_name, aggregation_type,
    CASE WHEN status = 'ok' THEN 'Metadata_' || field_name END AS source_field, status
FROM (
    SELECT *, CASE
        WHEN place IS NULL THEN 'no_metrics'
        WHEN coalesce(field_name, '') = '' THEN 'no_field'
        WHEN coalesce(aggregation_type, '') NOT IN ('min', 'max', 'avg', 'sum', 'count', 'approx_count_distinct')
            THEN 'unknown_aggregation'
        WHEN place > min(place) OVER (PARTITION BY project_id, field_name, aggregation_type) THEN 'repeated'
        ELSE 'ok' END AS status
    FROM projects LEFT JOIN entries USING (project_id)
)
