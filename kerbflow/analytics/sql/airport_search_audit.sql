-- uses: flatten_airports, airport_distances
SELECT city_id, icao,
       CASE WHEN searched IS NULL THEN 'catalogue_only' WHEN distance_km <= 50 THEN 'both'
            WHEN distance_km > 50 THEN 'too_far' ELSE 'not_located' END AS finding,
       distance_km
FROM (SELECT DISTINCT city_id, arrival_icao AS icao, true AS searched FROM flatten_airports)
FULL JOIN airport_distances USING (city_id, icao)
WHERE searched OR distance_km <= 50
