-- uses: flatten_arrivals
WITH listed AS (
    FROM flight LEFT JOIN (
        SELECT flight_num, arrival_time, arrival_icao, max(fetched_at) AS listed_at FROM flatten_arrivals GROUP BY ALL
    ) USING (flight_num, arrival_time, arrival_icao)
), compared AS (
    SELECT *, max(listed_at) OVER one_day AS last_listed,
           CASE WHEN flight_num IS NULL OR arrival_icao IS NULL OR count(DISTINCT arrival_time) OVER one_day < 2
                     OR listed_at = last_listed THEN 'current'
                WHEN coalesce(listed_at, '-infinity') < last_listed - INTERVAL 15 MINUTE THEN 'superseded'
                ELSE 'undecided' END AS standing
    FROM listed WINDOW one_day AS (PARTITION BY flight_num, arrival_icao, arrival_time::DATE)
)
FROM compared
