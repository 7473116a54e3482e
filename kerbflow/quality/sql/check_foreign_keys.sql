SELECT * FROM (
    SELECT 'population' AS table_name, population_id::VARCHAR AS row_key, city_id::VARCHAR AS missing_key
    FROM population ANTI JOIN city USING (city_id)
    UNION ALL SELECT 'airports', arrival_icao, city_id::VARCHAR FROM airports ANTI JOIN city USING (city_id)
    UNION ALL SELECT 'weather', weather_id::VARCHAR, city_id::VARCHAR FROM weather ANTI JOIN city USING (city_id)
    UNION ALL SELECT 'flight', flight_id::VARCHAR, arrival_icao FROM flight ANTI JOIN airports USING (arrival_icao)
)
WHERE missing_key IS NOT NULL
