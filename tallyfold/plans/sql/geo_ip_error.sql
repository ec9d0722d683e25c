WITH errors AS (
    SELECT DISTINCT event_id, project_id, own_cell, block_cell, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(block_latitude - geolocation.latitude) / 2) ** 2
        + cos(radians(block_latitude)) * cos(radians(geolocation.latitude))
            * sin(radians(block_longitude - geolocation.longitude) / 2) ** 2
    ))) AS km
    FROM located WHERE own_cell IS NOT NULL AND block_cell IS NOT NULL
)
SELECT project_id, count(*) AS events, avg(km) AS mean_km,
    list(km ORDER BY km)[(count(*) + 1) // 2] AS median_km, list(km ORDER BY km)[(9 * count(*) + 9) // 10] AS p90_km,
    count(*) FILTER (left(own_cell, 6) = left(block_cell, 6)) AS same_cell_6,
    count(*) FILTER (left(own_cell, 4) = left(block_cell, 4)) AS same_cell_4
FROM errors GROUP BY project_id
