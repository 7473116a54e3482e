-- uses: flatten_forecasts
SELECT city_id, forecast_time, CASE WHEN last_rain_prob >= 0.5 THEN 'turned_wet' ELSE 'turned_dry' END AS alert,
       first_rain_prob, last_rain_prob, last_fetched_at
FROM (
    SELECT city_id, forecast_time, max(fetched_at) AS last_fetched_at,
           first(rain_prob ORDER BY fetched_at, response_id, position) AS first_rain_prob,
           last(rain_prob ORDER BY fetched_at, response_id, position) AS last_rain_prob
    FROM flatten_forecasts WHERE rain_prob IS NOT NULL GROUP BY ALL
)
WHERE (first_rain_prob >= 0.5) <> (last_rain_prob >= 0.5)
