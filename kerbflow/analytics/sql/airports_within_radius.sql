-- uses: airport_distances
SELECT * FROM airport_distances WHERE distance_km <= 50
