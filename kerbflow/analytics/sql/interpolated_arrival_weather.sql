-- uses: city_flights
WITH readings AS (
    SELECT DISTINCT ON (city_id, forecast_time)
           city_id, forecast_time, temperature::DOUBLE AS temperature, rain_prob::DOUBLE AS rain_prob
    FROM weather WHERE temperature IS NOT NULL AND rain_prob IS NOT NULL ORDER BY weather_id
), bracketed AS (
    SELECT flight_id, f.city_id, b, a,
           coalesce(epoch_us(arrival_time - b.forecast_time)
                    / nullif(epoch_us(a.forecast_time - b.forecast_time), 0), 0) AS weight
    FROM city_flights f
    ASOF JOIN readings b ON f.city_id = b.city_id AND arrival_time >= b.forecast_time
    ASOF JOIN readings a ON f.city_id = a.city_id AND arrival_time <= a.forecast_time
    WHERE arrival_time - b.forecast_time <= INTERVAL 3 HOUR AND a.forecast_time - arrival_time <= INTERVAL 3 HOUR
)
SELECT flight_id, city_id, b.forecast_time AS time_before, a.forecast_time AS time_after,
       b.temperature + (a.temperature - b.temperature) * weight AS temperature,
       b.rain_prob + (a.rain_prob - b.rain_prob) * weight AS rain_prob
FROM bracketed
