-- uses: feed_responses
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses, count(document) AS usable,
       count(*) FILTER (status = 204) AS no_content, count(*) FILTER (status = 429) AS throttled,
       responses - usable - no_content - throttled AS failed
FROM feed_responses GROUP BY feed, hour_start
