-- uses: flatten_arrivals, flatten_forecasts
WITH arrivals AS (
    SELECT *, time_bucket(INTERVAL 3 HOUR, arrival_time + INTERVAL 90 MINUTE - INTERVAL 1 MICROSECOND) AS block_time
    FROM flatten_arrivals JOIN airports USING (arrival_icao) WHERE arrival_time IS NOT NULL AND city_id IS NOT NULL
)
SELECT a.response_id, a.position, a.city_id, block_time,
       f.response_id AS forecast_response_id, f.fetched_at AS forecast_fetched_at, temperature, rain_prob
FROM arrivals a
LEFT JOIN flatten_forecasts f ON f.city_id = a.city_id AND forecast_time = block_time AND f.fetched_at <= a.fetched_at
QUALIFY row_number() OVER (
    PARTITION BY a.response_id, a.position ORDER BY f.fetched_at DESC, f.response_id DESC, f.position DESC) = 1
