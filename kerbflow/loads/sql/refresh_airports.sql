-- uses: flatten_airports
WITH newest AS (
    SELECT response_id FROM feed_responses
    WHERE feed = 'airport' AND document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT arrival_icao, min(city.city_id) AS city_id
FROM flatten_airports JOIN newest USING (response_id) JOIN city USING (city_name)
WHERE length(arrival_icao) <= 4
GROUP BY arrival_icao
