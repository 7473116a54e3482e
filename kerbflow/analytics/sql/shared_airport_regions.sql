-- uses: flatten_airports
WITH RECURSIVE found AS (
    SELECT DISTINCT city_id, arrival_icao FROM flatten_airports
), reached (city_id, member) AS (
    SELECT city_id, city_id FROM city
    UNION
    SELECT reached.city_id, b.city_id FROM reached JOIN found a ON a.city_id = member JOIN found b USING (arrival_icao)
)
SELECT reached.city_id, min(member) AS region_id, count(DISTINCT member) AS region_cities,
       count(DISTINCT arrival_icao) AS region_airports
FROM reached LEFT JOIN found ON found.city_id = member
GROUP BY reached.city_id
