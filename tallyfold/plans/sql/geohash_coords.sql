SELECT DISTINCT event_id, left(own_cell, 6) AS geohash,
    CASE WHEN has_coordinates THEN [geolocation.longitude, geolocation.latitude] END AS lon_lat
FROM located
