-- uses: flatten_forecasts, flatten_arrivals
WITH elements AS (
    SELECT *, request_key NOT IN (SELECT city_id::VARCHAR FROM city) AS unknown_city FROM feed_elements
), judged AS (
    SELECT feed, response_id, position,
           CASE WHEN forecast_time IS NULL THEN 'incomplete'
                WHEN length(outlook) > 255 THEN 'too_long'
                WHEN unknown_city THEN 'unknown_city' END AS reason
    FROM elements LEFT JOIN flatten_forecasts USING (response_id, position) WHERE feed = 'forecast'
    UNION ALL
    SELECT feed, response_id, position,
           CASE WHEN json_type(element, '$.icao') IS DISTINCT FROM 'VARCHAR' OR (element ->> '$.icao') = ''
               THEN 'no_code'
                WHEN length(element ->> '$.icao') > 4 THEN 'too_long'
                WHEN unknown_city THEN 'unknown_city' END
    FROM elements WHERE feed = 'airport'
    UNION ALL
    SELECT feed, response_id, position,
           CASE WHEN arrival_time IS NULL THEN 'bad_time'
                WHEN length(flight_num) > 25 OR length(departure_icao) > 4 OR length(arrival_icao) > 4
                    THEN 'too_long' END
    FROM elements JOIN flatten_arrivals USING (response_id, position) WHERE feed = 'arrival'
)
SELECT * FROM judged WHERE reason IS NOT NULL
