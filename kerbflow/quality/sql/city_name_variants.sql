SELECT *, first(city_name) OVER (
           PARTITION BY lower(strip_accents(trim(city_name, ' ')))
           ORDER BY city_id NULLS LAST, city_name <> trim(city_name, ' '), city_name) AS preferred_name
FROM (
    SELECT city_name, min(city_id) AS city_id FROM (FROM city UNION ALL BY NAME FROM city_list)
    WHERE trim(city_name, ' ') <> '' GROUP BY city_name
)
QUALIFY city_name <> preferred_name
