-- uses: feed_elements
SELECT response_id, position, fetched_at,
       CASE WHEN json_type(element, '$.number') = 'VARCHAR' THEN element ->> '$.number' END AS flight_num,
       CASE WHEN json_type(element, '$.departure.airport.icao') IS NULL THEN 'N/D'
            WHEN json_type(element, '$.departure.airport.icao') = 'VARCHAR' THEN element ->> '$.departure.airport.icao'
       END AS departure_icao,
       try_strptime(
           replace(regexp_extract(
               element ->> '$.arrival.scheduledTime.local',
               '^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d)?)(Z|[+-]\d\d:\d\d)?$', 1), 'T', ' '),
           ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) AS arrival_time,
       request_key AS arrival_icao
FROM feed_elements
WHERE feed = 'arrival'
