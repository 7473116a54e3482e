-- uses: flatten_forecasts, flatten_arrivals
-- The job also reports empty tables, with zeros.
WITH keys (table_name, key_kind, parts) AS (
    SELECT 'city', 'primary', [city_id::VARCHAR] FROM city
    UNION ALL SELECT 'population', 'primary', [population_id::VARCHAR] FROM population
    UNION ALL SELECT 'airports', 'primary', [arrival_icao] FROM airports
    UNION ALL SELECT 'weather', 'primary', [weather_id::VARCHAR] FROM weather
    UNION ALL SELECT 'flight', 'primary', [flight_id::VARCHAR] FROM flight
    UNION ALL SELECT 'city', 'natural', [city_name] FROM city
    UNION ALL SELECT 'population', 'natural', [city_id::VARCHAR, timestamp_population::VARCHAR] FROM population
    UNION ALL SELECT 'weather', 'natural', [city_id::VARCHAR, forecast_time::VARCHAR] FROM weather
    UNION ALL SELECT 'flight', 'natural', [flight_num, arrival_time::VARCHAR, arrival_icao] FROM flight
    UNION ALL SELECT 'forecast_batch', 'natural', [city_id::VARCHAR, forecast_time::VARCHAR] FROM flatten_forecasts
    UNION ALL SELECT 'arrival_batch', 'natural', [flight_num, arrival_time::VARCHAR, arrival_icao] FROM flatten_arrivals
), counted AS (
    SELECT table_name, key_kind, list_count(parts) < len(parts) AS has_null, count(*) AS holders
    FROM keys GROUP BY table_name, key_kind, parts
)
SELECT table_name, key_kind, sum(holders)::BIGINT AS rows_checked,
       coalesce(sum(holders) FILTER (has_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (NOT has_null AND holders > 1) AS repeated_keys,
       coalesce(sum(holders - 1) FILTER (NOT has_null), 0)::BIGINT AS surplus_rows
FROM counted GROUP BY ALL
