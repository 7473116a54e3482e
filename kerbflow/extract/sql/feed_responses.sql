-- Each distinct response of the three feeds. `document` is its body if that is a usable JSON object.
SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT'
    THEN body::JSON END END AS document
FROM (
    SELECT 'forecast' AS feed, 'list' AS list_name, response_id, city_id::VARCHAR
        AS request_key, fetched_at, status, body
    FROM forecast_responses
    UNION
    SELECT 'airport', 'items', response_id, city_id::VARCHAR, fetched_at, status, body FROM airport_responses
    UNION
    SELECT 'arrival', 'arrivals', response_id, arrival_icao, fetched_at, status, body FROM arrival_responses
)
