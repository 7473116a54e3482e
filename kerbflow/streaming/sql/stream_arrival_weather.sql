-- uses: listed_city_flights, flatten_forecasts
SELECT a.*, forecast_time, outlook, temperature, rain_prob
FROM listed_city_flights a
LEFT JOIN flatten_forecasts f ON f.city_id = a.city_id
     AND forecast_time BETWEEN arrival_time - INTERVAL 90 MINUTE AND arrival_time + INTERVAL 90 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY flight_num, arrival_time, arrival_icao
    ORDER BY abs(epoch(arrival_time - forecast_time)), forecast_time,
             fetched_at DESC, response_id DESC, position DESC) = 1
