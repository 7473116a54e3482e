-- A local time is read with the offset of a day earlier, unless only the offset of a day later fits it.
WITH zones AS (
    SELECT icao AS arrival_icao, min(time_zone) AS time_zone FROM airport_catalogue
    WHERE time_zone IN (SELECT name FROM pg_timezone_names()) GROUP BY icao
), readings AS (
    SELECT flight_id, city_id, time_zone, arrival_time,
           timezone('UTC', timezone(time_zone, arrival_time - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS by_old_offset,
           timezone('UTC', timezone(time_zone, arrival_time + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS by_new_offset
    FROM flight LEFT JOIN airports USING (arrival_icao) LEFT JOIN zones USING (arrival_icao)
), arrivals AS MATERIALIZED (
    SELECT *, CASE WHEN time_zone IS NULL THEN arrival_time
                   WHEN timezone(time_zone, timezone('UTC', by_old_offset)) <> arrival_time
                    AND timezone(time_zone, timezone('UTC', by_new_offset)) = arrival_time THEN by_new_offset
                   ELSE by_old_offset END AS arrival_utc
    FROM readings
), matches AS (
    SELECT flight_id, weather_id, forecast_time, rain_prob FROM arrivals JOIN weather USING (city_id)
    WHERE forecast_time BETWEEN arrival_utc - INTERVAL 90 MINUTE AND arrival_utc + INTERVAL 90 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY flight_id
            ORDER BY abs(epoch_us(arrival_utc) - epoch_us(forecast_time)), forecast_time, weather_id) = 1
)
SELECT flight_id, time_zone, arrival_utc, weather_id, forecast_time, rain_prob
FROM arrivals LEFT JOIN matches USING (flight_id)
