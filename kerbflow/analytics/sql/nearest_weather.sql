-- uses: flight_weather_view
SELECT flight_id, a.city_id, f.arrival_time, weather_id, forecast_time, gap_seconds,
       outlook, temperature, feels_like, wind_speed, rain_prob
FROM flight f LEFT JOIN airports a USING (arrival_icao) LEFT JOIN flight_weather_view USING (flight_id)
QUALIFY row_number() OVER (
    PARTITION BY flight_id
        ORDER BY abs(epoch_us(f.arrival_time) - epoch_us(forecast_time)), forecast_time, weather_id) = 1
