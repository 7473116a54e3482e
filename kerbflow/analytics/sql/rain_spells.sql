WITH marked AS (
    SELECT *, lag(rain_prob) OVER timeline >= 0.5
        AND forecast_time - lag(forecast_time) OVER timeline <= INTERVAL 3 HOUR AS continues
    FROM weather WINDOW timeline AS (PARTITION BY city_id ORDER BY forecast_time)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY city_id ORDER BY forecast_time) AS spell
    FROM marked WHERE rain_prob >= 0.5
)
SELECT city_id, min(forecast_time) AS first_time, max(forecast_time) AS last_time, count(*) AS blocks,
       max(rain_prob) AS max_rain_prob
FROM numbered GROUP BY city_id, spell
