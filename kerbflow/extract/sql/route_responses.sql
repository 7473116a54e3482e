-- uses: feed_responses
SELECT feed, response_id, request_key, fetched_at, status,
       CASE WHEN status IS NULL THEN 'no_answer'
            WHEN status = 204 THEN 'no_content'
            WHEN status <> 200 THEN 'bad_status'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document, '$.' || list_name) IS DISTINCT FROM 'ARRAY' THEN 'no_list'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN json_array_length(document, '$.' || list_name)::INTEGER END AS item_count
FROM feed_responses
