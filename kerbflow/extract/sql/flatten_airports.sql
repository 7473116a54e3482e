-- uses: feed_elements
SELECT response_id, position, city_id, city_name, fetched_at, element ->> '$.icao' AS arrival_icao
FROM feed_elements JOIN city ON request_key = city_id::VARCHAR
WHERE feed = 'airport' AND json_type(element, '$.icao') = 'VARCHAR' AND arrival_icao <> ''
