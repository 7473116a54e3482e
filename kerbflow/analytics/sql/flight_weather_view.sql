SELECT flight_id, weather_id, city_id, flight_num, arrival_icao, arrival_time, forecast_time,
       date_sub('second', forecast_time, arrival_time) AS gap_seconds,
       outlook, temperature, feels_like, wind_speed, rain_prob
FROM flight JOIN airports USING (arrival_icao) JOIN weather USING (city_id)
WHERE forecast_time BETWEEN arrival_time - INTERVAL 90 MINUTE AND arrival_time + INTERVAL 90 MINUTE
