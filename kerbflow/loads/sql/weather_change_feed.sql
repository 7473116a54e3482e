-- uses: winning_forecasts
SELECT city_id, forecast_time, CASE WHEN weather_id IS NULL THEN 'insert' ELSE 'update' END AS change_kind, weather_id,
       CASE WHEN weather_id IS NOT NULL THEN concat_ws(',',
           CASE WHEN o.outlook IS DISTINCT FROM n.outlook THEN 'outlook' END,
           CASE WHEN o.temperature IS DISTINCT FROM n.temperature THEN 'temperature' END,
           CASE WHEN o.feels_like IS DISTINCT FROM n.feels_like THEN 'feels_like' END,
           CASE WHEN o.wind_speed IS DISTINCT FROM n.wind_speed THEN 'wind_speed' END,
           CASE WHEN o.rain_prob IS DISTINCT FROM n.rain_prob THEN 'rain_prob' END)
       END AS changed_columns,
       o.outlook AS old_outlook, n.outlook AS new_outlook,
       o.temperature AS old_temperature, n.temperature AS new_temperature,
       o.rain_prob AS old_rain_prob, n.rain_prob AS new_rain_prob
FROM winning_forecasts n LEFT JOIN weather o USING (city_id, forecast_time)
WHERE changed_columns IS DISTINCT FROM ''
