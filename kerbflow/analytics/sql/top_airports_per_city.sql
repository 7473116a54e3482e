-- uses: airports_within_radius
SELECT city_id, (row_number() OVER (PARTITION BY city_id ORDER BY distance_km, icao))::INTEGER AS distance_rank,
       icao, distance_km, count(*) OVER (PARTITION BY city_id) AS airports_in_reach
FROM airports_within_radius QUALIFY distance_rank <= 10
