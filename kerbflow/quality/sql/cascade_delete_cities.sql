WITH gone AS (SELECT city_id FROM city SEMI JOIN city_removals USING (city_id))
SELECT 'city' AS table_name, city_id::VARCHAR AS row_key, city_id FROM gone
UNION ALL SELECT 'population', population_id::VARCHAR, city_id FROM population JOIN gone USING (city_id)
UNION ALL SELECT 'weather', weather_id::VARCHAR, city_id FROM weather JOIN gone USING (city_id)
UNION ALL SELECT 'airports', arrival_icao, city_id FROM airports JOIN gone USING (city_id)
UNION ALL SELECT 'flight', flight_id::VARCHAR, city_id
FROM flight JOIN airports USING (arrival_icao) JOIN gone USING (city_id)
