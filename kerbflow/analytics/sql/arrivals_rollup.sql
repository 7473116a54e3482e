-- uses: nearest_weather
SELECT CASE grouping(country, city_id, arrival_icao) WHEN 0 THEN 'airport' WHEN 1 THEN 'city' WHEN 3 THEN 'country'
            ELSE 'total' END AS grain,
       country, city_id, arrival_icao, count(*) AS arrivals, count(DISTINCT flight_num) AS flight_numbers,
       count(*) FILTER (rain_prob >= 0.5) AS wet_arrivals
FROM nearest_weather JOIN flight USING (flight_id) JOIN city USING (city_id)
GROUP BY ROLLUP (country, city_id, arrival_icao)
HAVING count(*) > 0
