WITH figures AS (
    SELECT city_id, timestamp_population AS to_year, arg_max(population_size, population_id) AS to_size
    FROM population WHERE city_id IS NOT NULL AND timestamp_population IS NOT NULL AND population_size > 0 GROUP BY ALL
)
SELECT city_id, to_year, lag(to_year) OVER years AS from_year, lag(to_size) OVER years AS from_size, to_size,
       pow(to_size::DOUBLE / from_size::DOUBLE, 1 / (to_year - from_year)) AS yearly_factor
FROM figures WINDOW years AS (PARTITION BY city_id ORDER BY to_year)
QUALIFY from_year IS NOT NULL
