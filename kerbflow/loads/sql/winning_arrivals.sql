-- uses: accepted_arrivals
SELECT flight_num, departure_icao, arrival_time, arrival_icao FROM accepted_arrivals
QUALIFY flight_num IS NULL OR row_number() OVER (
    PARTITION BY flight_num, arrival_time, arrival_icao ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
