WITH figures AS (
    SELECT city_id, timestamp_population AS year, arg_max(population_size, population_id) AS population_size
    FROM population WHERE city_id IS NOT NULL AND timestamp_population IS NOT NULL AND population_size > 0 GROUP BY ALL
), compared AS (
    SELECT *, quantile_disc(population_size, 0.5) OVER (PARTITION BY city_id) AS usual_size FROM figures
)
SELECT *, (round(population_size * 100 / pow(10, round(log10(population_size / usual_size)))) / 100)::DECIMAL(10, 2)
          AS suggested_size
FROM compared WHERE population_size >= 5 * usual_size
