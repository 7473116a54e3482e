-- uses: city_distances
WITH RECURSIVE near AS (
    SELECT city_id, other_id FROM city_distances WHERE distance_km <= 30
), counted AS (
    SELECT city_id, count(*) AS neighbours FROM near GROUP BY city_id
), reached (city_id, core_id) AS (
    SELECT city_id, city_id FROM counted WHERE neighbours >= 3
    UNION
    SELECT other_id, core_id FROM reached JOIN counted USING (city_id) JOIN near USING (city_id) WHERE neighbours >= 3
)
SELECT city_id, neighbours,
       CASE WHEN neighbours >= 3 THEN 'core' WHEN min(core_id) IS NOT NULL THEN 'border' ELSE 'remote' END AS kind,
       min(core_id) AS zone_id
FROM counted LEFT JOIN reached USING (city_id)
GROUP BY city_id, neighbours
