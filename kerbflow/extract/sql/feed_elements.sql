-- uses: feed_responses
-- Each element of each usable response's list.
SELECT feed, response_id, request_key, fetched_at,
       (generate_subscripts(elements, 1) - 1)::INTEGER AS position, unnest(elements) AS element
FROM (SELECT *, json_extract(json_extract(document, '$.' || list_name), '$[*]') AS elements FROM feed_responses)
