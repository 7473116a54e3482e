SELECT *, 1::BIGINT AS copies FROM flight WHERE flight_num IS NOT NULL
UNION ALL
SELECT *, count(*) OVER same_flight FROM flight WHERE flight_num IS NULL
WINDOW same_flight AS (PARTITION BY departure_icao, arrival_time, arrival_icao)
QUALIFY flight_id = min(flight_id) OVER same_flight
