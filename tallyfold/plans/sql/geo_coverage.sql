SELECT project_id, arrival_day, count(*) AS events,
    count(*) FILTER (outcome = 1) AS by_coordinates, count(*) FILTER (outcome = 2) AS no_address,
    count(*) FILTER (outcome = 3) AS not_ipv4, count(*) FILTER (outcome = 4) AS no_block,
    count(*) FILTER (outcome = 5) AS no_point, count(*) FILTER (outcome = 6) AS by_address,
    count(DISTINCT left(cell, 6)) AS cells
FROM (
    SELECT *, CASE
        WHEN has_coordinates THEN 1
        WHEN ip_address IS NULL OR ip_address = '' THEN 2
        WHEN ip_address NOT IN (SELECT text FROM ipv4) THEN 3
        WHEN network IS NULL THEN 4
        WHEN block_cell IS NULL THEN 5
        ELSE 6 END AS outcome
    FROM located
)
GROUP BY ALL
