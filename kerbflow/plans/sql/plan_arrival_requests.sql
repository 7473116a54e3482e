-- uses: flatten_airports
-- For the run date 2025-03-31.
SELECT DISTINCT arrival_icao, TIMESTAMP '2025-04-01 08:00:00' AS window_start,
       TIMESTAMP '2025-04-01 20:00:00' AS window_end,
       'https://air.example.org/flights/airports/icao/' || arrival_icao || '/2025-04-01T08:00/2025-04-01T20:00'
       || '?withLeg=true&direction=Arrival&withCancelled=true&withCodeshared=true'
       || '&withCargo=true&withPrivate=true&withLocation=false' AS url
FROM flatten_airports
