-- uses: airport_distances
SELECT city_id, icao, distance_km
FROM city LEFT JOIN (FROM airport_distances WHERE icao IN (SELECT arrival_icao FROM flight)) USING (city_id)
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY distance_km, icao) = 1
