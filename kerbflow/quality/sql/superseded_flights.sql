-- uses: flight_standing
WITH replacements AS (
    SELECT flight_num, arrival_icao, arrival_time::DATE AS arrival_date, 'superseded' AS standing,
           max(flight_id) AS current_flight_id, max(arrival_time) AS current_arrival_time
    FROM flight_standing f WHERE f.standing = 'current' GROUP BY 1, 2, 3 HAVING count(DISTINCT arrival_time) = 1
)
SELECT flight_id, flight_num, arrival_icao, arrival_time, standing, current_flight_id, current_arrival_time
FROM (SELECT *, arrival_time::DATE AS arrival_date FROM flight_standing WHERE standing <> 'current')
LEFT JOIN replacements USING (flight_num, arrival_icao, arrival_date, standing)
