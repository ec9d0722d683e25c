SELECT project_id, delay_minutes, count(*) AS events, count(*) FILTER (lost) AS lost_events,
    count(DISTINCT bucket_start) FILTER (lost) AS harmed_buckets, lost_events / events AS lost_share
FROM (
    SELECT *, bucket_start + INTERVAL 5 MINUTE <= newest_before - to_minutes(delay_minutes) AS lost
    FROM (SELECT *, unnest([1, 5, 15, 60, 1440]) AS delay_minutes FROM plausible)
)
GROUP BY project_id, delay_minutes
