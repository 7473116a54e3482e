WITH days AS (
    SELECT *, forecast_time::DATE AS forecast_date, lower(trim(outlook, ' ')) AS plain_outlook FROM weather
), outlooks AS (
    SELECT city_id, forecast_date, plain_outlook AS main_outlook FROM days WHERE plain_outlook <> ''
    GROUP BY city_id, forecast_date, plain_outlook
    QUALIFY row_number() OVER (PARTITION BY city_id, forecast_date ORDER BY count(*) DESC, plain_outlook) = 1
)
SELECT city_id, forecast_date, count(*) AS blocks, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature,
       avg(temperature::DOUBLE) AS mean_temperature, max(wind_speed) AS max_wind_speed, max(rain_prob) AS max_rain_prob,
       main_outlook
FROM days LEFT JOIN outlooks USING (city_id, forecast_date)
GROUP BY ALL
