-- uses: winning_arrivals, refresh_airports
-- The ids of inserted rows are not fixed, and are null here.
WITH incoming AS (
    SELECT w.*, city_name FROM winning_arrivals w LEFT JOIN refresh_airports USING (arrival_icao)
    LEFT JOIN city USING (city_id)
)
SELECT flight_id, n.*, CASE WHEN flight_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM incoming n LEFT JOIN flight USING (flight_num, arrival_time, arrival_icao)
UNION ALL
SELECT *, 'kept' FROM flight ANTI JOIN incoming USING (flight_num, arrival_time, arrival_icao)
