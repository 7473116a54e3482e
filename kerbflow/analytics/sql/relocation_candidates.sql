-- uses: nearest_weather, city_distances
WITH dry AS (
    SELECT city_id, arrival_time::DATE AS plan_date, count(*) AS n
    FROM nearest_weather WHERE rain_prob < 0.5 GROUP BY ALL
), city_days AS (
    SELECT city_id, plan_date, coalesce(n, 0) AS dry_arrivals
    FROM (SELECT DISTINCT city_id, forecast_time::DATE AS plan_date FROM weather)
    LEFT JOIN dry USING (city_id, plan_date)
)
SELECT own.city_id, own.plan_date, own.dry_arrivals,
       other.city_id AS target_city_id, other.dry_arrivals AS target_dry_arrivals, distance_km
FROM city_days own
JOIN city_distances USING (city_id)
JOIN city_days other ON other.city_id = other_id AND other.plan_date = own.plan_date
WHERE distance_km <= 100 AND NOT same_name AND other.dry_arrivals > own.dry_arrivals
QUALIFY row_number() OVER (PARTITION BY own.city_id, own.plan_date ORDER BY other.dry_arrivals DESC, other.city_id) = 1
