WITH moves AS (
    SELECT city_id, city_name, min(city_id) OVER (PARTITION BY city_name) AS survivor FROM city
), figures AS (
    SELECT survivor, count(DISTINCT timestamp_population) + count(*) - count(timestamp_population) AS n
    FROM population JOIN moves USING (city_id) GROUP BY survivor
), codes AS (
    SELECT survivor, count(*) AS n FROM airports JOIN moves USING (city_id) GROUP BY survivor
), blocks AS (
    SELECT survivor, count(DISTINCT forecast_time) AS n, max(weather_id) AS max_weather_id
    FROM weather JOIN moves USING (city_id) GROUP BY survivor
)
SELECT survivor AS city_id, city_name, count(*) - 1 AS merged_cities, coalesce(figures.n, 0) AS population_rows,
       coalesce(codes.n, 0) AS airport_rows, coalesce(blocks.n, 0) AS weather_rows, max_weather_id
FROM moves LEFT JOIN figures USING (survivor) LEFT JOIN codes USING (survivor) LEFT JOIN blocks USING (survivor)
GROUP BY ALL
