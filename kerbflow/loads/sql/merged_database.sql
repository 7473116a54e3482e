-- uses: winning_forecasts, winning_arrivals
-- What database_upsert returns. The ids of inserted rows are not fixed, and are null here.
WITH old_weather AS (
    FROM weather QUALIFY weather_id = min(weather_id) OVER (PARTITION BY city_id, forecast_time)
), old_flights AS (
    FROM flight QUALIFY flight_id = min(flight_id) OVER (PARTITION BY flight_num, arrival_time, arrival_icao)
        OR flight_num IS NULL OR arrival_time IS NULL OR arrival_icao IS NULL
), new_flights AS (
    SELECT w.*, city_name FROM winning_arrivals w LEFT JOIN airports USING (arrival_icao) LEFT JOIN city USING (city_id)
), merged_weather AS (
    SELECT weather_id AS row_id, n.*, CASE WHEN weather_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM winning_forecasts n LEFT JOIN old_weather USING (city_id, forecast_time)
    UNION ALL
    SELECT *, 'kept' FROM old_weather ANTI JOIN winning_forecasts USING (city_id, forecast_time)
), merged_flights AS (
    SELECT flight_id AS row_id, n.*, CASE WHEN flight_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM new_flights n LEFT JOIN old_flights USING (flight_num, arrival_time, arrival_icao)
    UNION ALL
    SELECT *, 'kept' FROM old_flights ANTI JOIN new_flights USING (flight_num, arrival_time, arrival_icao)
)
SELECT * EXCLUDE (action), action FROM (
    SELECT 'weather' AS table_name, * FROM merged_weather
    UNION ALL BY NAME
    SELECT 'flight' AS table_name, * FROM merged_flights
)
