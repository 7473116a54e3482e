SELECT arrival_icao, flight.city_name AS copied_name, city.city_name,
       count(*) AS flights, max(arrival_time) AS last_arrival
FROM flight JOIN airports USING (arrival_icao) JOIN city USING (city_id)
WHERE flight.city_name IS DISTINCT FROM city.city_name
GROUP BY ALL
