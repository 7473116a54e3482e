-- uses: flight_standing
WITH timed AS (
    SELECT *, coalesce(departure_icao NOT IN ('', 'N/D'), false) AS has_origin
    FROM flight_standing WHERE arrival_icao IS NOT NULL AND arrival_time IS NOT NULL
), landings AS (
    SELECT arrival_icao, arrival_time, has_origin, CASE WHEN has_origin THEN departure_icao ELSE flight_num END,
           count(*) AS n, count(*) FILTER (standing = 'superseded') AS gone,
           count(*) FILTER (standing = 'undecided') AS doubtful
    FROM timed GROUP BY ALL
)
SELECT arrival_icao, arrival_time::DATE AS arrival_date, sum(n)::BIGINT AS flight_rows,
       sum(gone)::BIGINT AS superseded_rows, sum(doubtful)::BIGINT AS undecided_rows,
       count(*) FILTER (n > gone) AS aircraft, count(*) FILTER (n > gone + 1) AS listed_repeatedly
FROM landings GROUP BY ALL
