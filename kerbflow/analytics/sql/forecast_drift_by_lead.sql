-- uses: flatten_forecasts
WITH ahead AS (
    SELECT * FROM flatten_forecasts
    WHERE temperature IS NOT NULL AND rain_prob IS NOT NULL AND forecast_time >= fetched_at
), final AS (
    SELECT * FROM ahead
    QUALIFY row_number() OVER (PARTITION BY city_id, forecast_time
        ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT city_id, date_sub('day', early.fetched_at, forecast_time)::INTEGER AS lead_days, count(*) AS comparisons,
       avg(abs(early.temperature - final.temperature)) AS mean_abs_change,
       max(abs(early.temperature - final.temperature)) AS max_abs_change,
       count(*) FILTER ((early.rain_prob >= 0.5) <> (final.rain_prob >= 0.5)) AS rain_flips
FROM ahead early JOIN final USING (city_id, forecast_time)
WHERE early.fetched_at < final.fetched_at
GROUP BY ALL
