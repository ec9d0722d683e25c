SELECT project_id, hour_start, if(volume > baseline, 'surge', 'drop') AS alert, volume, baseline
FROM (
    SELECT now.project_id, now.hour_start, now.value_count AS volume, median(past.value_count)::BIGINT AS baseline
    FROM (SELECT *, unnest(range(1, 8)) AS days_back FROM hourly_latency) AS now
    JOIN hourly_latency AS past
        ON past.project_id = now.project_id AND past.hour_start = now.hour_start - to_days(days_back::INT)
    GROUP BY ALL HAVING count(*) = 7
)
WHERE (volume >= 10 AND volume > 3 * baseline) OR (baseline >= 10 AND baseline > 3 * volume)
