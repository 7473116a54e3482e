-- uses: accepted_forecasts
WITH winners AS (
    SELECT fetched_at::DATE AS run_date, city_id, forecast_time,
           (outlook, temperature, feels_like, wind_speed, rain_prob) AS stated
    FROM accepted_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY run_date, city_id, forecast_time ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
), versions AS (
    SELECT *, lag(stated) OVER (PARTITION BY city_id, forecast_time ORDER BY run_date NULLS FIRST) AS earlier
    FROM (
        FROM winners
        UNION ALL
        SELECT NULL, city_id, forecast_time, (outlook, temperature, feels_like, wind_speed, rain_prob) FROM weather
    )
), runs AS (
    SELECT fetched_at::DATE AS run_date, count(DISTINCT response_id) AS responses FROM forecast_responses GROUP BY ALL
), counted AS (
    SELECT run_date, responses,
           count(stated) FILTER (earlier IS NULL) AS inserted,
           count(earlier) FILTER (earlier IS DISTINCT FROM stated) AS changed,
           count(earlier) FILTER (earlier IS NOT DISTINCT FROM stated) AS unchanged
    FROM runs LEFT JOIN versions USING (run_date)
    GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM weather) + sum(inserted) OVER (ORDER BY run_date))::BIGINT AS table_rows FROM counted
