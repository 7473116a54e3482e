-- uses: feed_responses
WITH subjects AS (
    SELECT 'forecast' AS feed, city_id::VARCHAR AS request_key
    FROM city WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    UNION ALL
    SELECT 'arrival', arrival_icao FROM airports
), made AS (
    SELECT *, fetched_at::DATE AS run_date FROM feed_responses
)
SELECT feed, request_key, run_date, count(response_id) AS attempts,
       last(status ORDER BY fetched_at, response_id) AS last_status
FROM subjects JOIN (SELECT DISTINCT feed, run_date FROM made) USING (feed)
LEFT JOIN made USING (feed, request_key, run_date)
GROUP BY ALL
HAVING count(*) FILTER (status = 204 OR document IS NOT NULL) = 0
