SELECT 'rollup-' || project_id || '-' || strftime(batch_start, '%Y%m%d') AS source_target,
    'rollup-' || project_id || '-' || if(
        batch_start::DATE - bucket_start::DATE BETWEEN 0 AND 30, strftime(bucket_start, '%Y%m%d'), 'suspect'
    ) AS final_target,
    count(*) AS stored_rows, sum(value_count)::BIGINT AS value_count
FROM stored_rollups GROUP BY ALL
