-- uses: accepted_forecasts
SELECT city_id, forecast_time, outlook, temperature, feels_like, wind_speed, rain_prob
FROM accepted_forecasts
QUALIFY row_number() OVER (PARTITION BY city_id, forecast_time
    ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
