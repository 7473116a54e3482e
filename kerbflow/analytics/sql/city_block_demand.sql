-- uses: nearest_weather
WITH landings AS (
    SELECT weather_id, count(*) AS flights, count(DISTINCT arrival_icao) AS codes
    FROM nearest_weather JOIN flight USING (flight_id) GROUP BY weather_id
)
SELECT city_id, forecast_time, outlook, temperature, wind_speed, rain_prob,
       coalesce(flights, 0) AS arrivals, coalesce(codes, 0) AS active_airports,
       (SELECT population_size FROM population p
        WHERE p.city_id = w.city_id AND timestamp_population <= year(w.forecast_time) AND population_size > 0
        ORDER BY timestamp_population DESC, population_id DESC LIMIT 1) AS population_size
FROM weather w LEFT JOIN landings USING (weather_id)
