-- uses: flatten_arrivals
SELECT DISTINCT flight_num, arrival_time, arrival_icao, city_id FROM flatten_arrivals JOIN airports USING (arrival_icao)
WHERE flight_num IS NOT NULL AND arrival_time IS NOT NULL AND city_id IS NOT NULL
