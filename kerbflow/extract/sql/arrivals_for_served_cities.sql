-- uses: flatten_arrivals, flatten_airports
SELECT response_id, position, city_name, flight_num, departure_icao, arrival_time, arrival_icao
FROM flatten_arrivals LEFT JOIN (SELECT DISTINCT arrival_icao, city_name FROM flatten_airports) USING (arrival_icao)
