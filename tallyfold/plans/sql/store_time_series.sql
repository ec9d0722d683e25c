SELECT project_id, hour_start, value_count, max_value,
    CASE WHEN value_count > 0 THEN sum_value / value_count END AS avg_value,
    CASE WHEN sum(value_count) OVER last_day > 0
        THEN sum(sum_value) OVER last_day / sum(value_count) OVER last_day END AS avg_24h
FROM hourly_latency
WINDOW last_day AS (PARTITION BY project_id ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
