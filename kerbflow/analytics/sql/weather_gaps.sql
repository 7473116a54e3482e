WITH grid AS (
    SELECT city_id, min(forecast_time) AS first_time,
           unnest(generate_series(min(forecast_time)::DATE::TIMESTAMP, max(forecast_time), INTERVAL 3 HOUR))
               AS missing_time
    FROM weather GROUP BY city_id
), missing AS (
    SELECT * FROM grid g ANTI JOIN weather w ON w.city_id = g.city_id AND forecast_time = missing_time
    WHERE missing_time > first_time
)
SELECT city_id, missing_time,
       max(forecast_time) FILTER (forecast_time < missing_time) AS previous_time,
       min(forecast_time) FILTER (forecast_time > missing_time) AS next_time,
       arg_max(temperature, forecast_time) FILTER (forecast_time < missing_time) AS last_temperature,
       arg_max(rain_prob, forecast_time) FILTER (forecast_time < missing_time) AS last_rain_prob
FROM missing JOIN weather USING (city_id)
GROUP BY city_id, missing_time
