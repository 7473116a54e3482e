-- uses: flatten_arrivals
SELECT *, (SELECT coalesce(max(flight_id), 0) FROM flight)
          + row_number() OVER (ORDER BY flight_num, arrival_time, arrival_icao) AS flight_id
FROM (
    SELECT flight_num, arrival_time, arrival_icao
    FROM flatten_arrivals WHERE flight_num IS NOT NULL AND arrival_time IS NOT NULL
    EXCEPT
    SELECT flight_num, arrival_time, arrival_icao FROM flight
)
