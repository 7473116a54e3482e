SELECT icao, radians(latitude) AS lat, radians(longitude) AS lon
FROM airport_catalogue WHERE icao <> '' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
