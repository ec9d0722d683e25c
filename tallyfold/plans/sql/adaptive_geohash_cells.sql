WITH levels AS (
    SELECT project_id, event_id, left(cell, geohash_length) AS prefix, geohash_length,
        count(*) OVER (PARTITION BY project_id, left(cell, geohash_length)) AS events,
        count(*) OVER (PARTITION BY project_id, geohash_length) AS total
    FROM (
        SELECT *, unnest(range(1, 9))::INT AS geohash_length
        FROM (SELECT DISTINCT event_id, project_id, cell FROM located WHERE project_id IS NOT NULL AND cell IS NOT NULL)
    )
)
SELECT DISTINCT project_id, prefix AS cell, geohash_length, events, events > 20 AND 100 * events > total AS crowded
FROM levels WHERE NOT crowded OR geohash_length = 8
QUALIFY geohash_length = min(geohash_length) OVER (PARTITION BY event_id)
