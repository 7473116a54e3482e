-- The flights whose airport belongs to a city.
SELECT flight.* EXCLUDE (city_name), city_id, arrival_time::DATE AS arrival_date
FROM flight JOIN airports USING (arrival_icao) WHERE city_id IS NOT NULL
