SELECT city_id, city_name, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
FROM city WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
