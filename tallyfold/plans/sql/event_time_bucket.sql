SELECT DISTINCT event_id, event_time, bucket_start,
    date_diff('second', event_time, date_trunc('second', arrived_at)) AS delay_seconds
FROM feed WHERE event_time IS NOT NULL
