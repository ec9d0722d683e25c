SELECT DISTINCT event_id, network, block_latitude AS latitude, block_longitude AS longitude,
    left(block_cell, 6) AS geohash
FROM located
