-- uses: winning_arrivals
-- The ids of inserted rows are not fixed, and are null here.
WITH incoming AS (
    SELECT w.*, city_name FROM winning_arrivals w LEFT JOIN airports USING (arrival_icao) LEFT JOIN city USING (city_id)
    WHERE flight_num IS NOT NULL
)
SELECT flight_id, n.* FROM incoming n LEFT JOIN flight USING (flight_num, arrival_time, arrival_icao)
UNION ALL
SELECT * FROM flight ANTI JOIN incoming USING (flight_num, arrival_time, arrival_icao)
