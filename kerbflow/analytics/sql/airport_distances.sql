-- uses: located_cities, located_airports
SELECT city_id, icao,
       min(2 * 6371.0088 * asin(sqrt(least(1,
           pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))))
               AS distance_km
FROM located_cities a, located_airports b
GROUP BY ALL
