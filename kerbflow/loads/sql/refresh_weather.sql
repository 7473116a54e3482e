-- uses: winning_forecasts
-- The ids of inserted rows are not fixed, and are null here.
SELECT weather_id, n.*, CASE WHEN weather_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM winning_forecasts n LEFT JOIN weather USING (city_id, forecast_time)
UNION ALL
SELECT *, 'kept' FROM weather ANTI JOIN winning_forecasts USING (city_id, forecast_time)
