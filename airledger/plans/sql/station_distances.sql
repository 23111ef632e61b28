-- The distance between any two stations less than a degree of latitude apart.
WITH located AS (
    SELECT location_id, latitude, longitude
    FROM locations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT own.location_id, other.location_id AS neighbour_id,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(other.latitude - own.latitude) / 2), 2)
        + cos(radians(own.latitude)) * cos(radians(other.latitude))
        * pow(sin(radians(other.longitude - own.longitude) / 2), 2)))) AS distance_km
FROM located AS own
JOIN located AS other ON other.latitude BETWEEN own.latitude - 1 AND own.latitude + 1
WHERE own.location_id != other.location_id
