-- uses: flatten_arrivals
WITH listed AS (
    SELECT flight_num, arrival_icao, arrival_time::DATE AS arrival_date, response_id, fetched_at,
           arg_max(arrival_time, position) AS new_time
    FROM flatten_arrivals WHERE flight_num IS NOT NULL AND arrival_time IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (new_time),
       lag(new_time) OVER (PARTITION BY flight_num, arrival_icao, arrival_date
           ORDER BY fetched_at, response_id) AS old_time,
       new_time, date_sub('second', old_time, new_time) AS shift_seconds
FROM listed QUALIFY old_time <> new_time
