SELECT project_id, arrival_day, target_id,
    (sum(count(*)) OVER (PARTITION BY project_id, arrival_day))::BIGINT AS day_events, count(*) AS estimated_events
FROM feed WHERE project_id IS NOT NULL AND target_id IS NOT NULL
GROUP BY project_id, arrival_day, target_id
QUALIFY 50 * estimated_events >= day_events
