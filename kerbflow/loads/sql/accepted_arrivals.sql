-- uses: flatten_arrivals
-- The listings that may enter the flight table.
SELECT * FROM flatten_arrivals
WHERE arrival_time IS NOT NULL AND coalesce(length(flight_num), 0) <= 25
  AND coalesce(length(departure_icao), 0) <= 4 AND length(arrival_icao) <= 4
