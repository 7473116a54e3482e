-- uses: city_flights
WITH figures AS (
    SELECT * FROM population WHERE timestamp_population IS NOT NULL AND population_size > 0
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY timestamp_population DESC, population_id DESC) = 1
)
SELECT city_id, city_name, count(arrival_date) AS arrivals, count(DISTINCT arrival_date) AS active_days,
       population_size, timestamp_population AS population_year,
       arrivals / nullif(active_days, 0) / population_size::DOUBLE AS daily_per_million
FROM city LEFT JOIN city_flights USING (city_id) LEFT JOIN figures USING (city_id)
GROUP BY city_id, city_name, population_size, timestamp_population
