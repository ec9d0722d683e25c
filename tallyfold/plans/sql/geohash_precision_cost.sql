WITH cut AS (
    SELECT project_id, bucket_start, event_type, geohash_length, left(cell, geohash_length) AS prefix,
        count(*) OVER (PARTITION BY project_id, left(cell, geohash_length)) AS in_cell
    FROM (SELECT *, unnest(range(1, 9))::INT AS geohash_length FROM located)
    WHERE project_id IS NOT NULL AND event_time IS NOT NULL AND cell IS NOT NULL
)
SELECT project_id, geohash_length, count(DISTINCT prefix) AS cells,
    count(DISTINCT (bucket_start, event_type, prefix)) AS rollup_rows,
    first(prefix ORDER BY in_cell DESC, prefix) AS busiest_cell, max(in_cell) AS busiest_events
FROM cut GROUP BY ALL
