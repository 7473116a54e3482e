-- uses: refresh_airports
SELECT code AS arrival_icao, change_kind, old_city_id, new_city_id,
       (SELECT count(*) FROM flight WHERE flight.arrival_icao = code) AS stored_flights
FROM (
    SELECT coalesce(o.arrival_icao, n.arrival_icao) AS code, o.city_id AS old_city_id, n.city_id AS new_city_id,
           CASE WHEN o.arrival_icao IS NULL THEN 'added'
                WHEN n.arrival_icao IS NULL THEN 'dropped'
                WHEN o.city_id IS DISTINCT FROM n.city_id THEN 'moved' END AS change_kind
    FROM airports o FULL JOIN refresh_airports n ON o.arrival_icao = n.arrival_icao
)
WHERE change_kind IS NOT NULL
