-- uses: city_flights
SELECT least(o.city_id, f.city_id) AS city_a, greatest(o.city_id, f.city_id) AS city_b,
       date_trunc('week', arrival_date)::DATE AS week_start,
       count(*) FILTER (o.city_id < f.city_id) AS a_to_b, count(*) FILTER (o.city_id > f.city_id) AS b_to_a,
       (a_to_b - b_to_a) / count(*) AS imbalance
FROM city_flights f JOIN airports o ON o.arrival_icao = f.departure_icao
WHERE arrival_time IS NOT NULL AND o.city_id <> f.city_id
GROUP BY city_a, city_b, week_start
