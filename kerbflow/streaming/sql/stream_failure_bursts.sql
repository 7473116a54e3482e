WITH failures AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY arrival_icao
        ORDER BY fetched_at) <= INTERVAL 10 MINUTE AS continues
    FROM (SELECT DISTINCT * FROM arrival_responses WHERE status IS NULL OR status NOT IN (200, 204))
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY arrival_icao ORDER BY fetched_at) AS burst
    FROM failures
)
SELECT arrival_icao, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS failures,
       count(*) FILTER (status = 429) AS throttled
FROM numbered GROUP BY arrival_icao, burst
