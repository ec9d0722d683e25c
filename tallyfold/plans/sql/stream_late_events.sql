SELECT DISTINCT event_id, project_id, batch_start, bucket_start, newest_before - INTERVAL 5 MINUTE AS watermark_time
FROM plausible WHERE bucket_start + INTERVAL 5 MINUTE <= watermark_time
