-- uses: feed_elements
SELECT response_id, position, try_cast(request_key AS BIGINT) AS city_id, fetched_at,
       try_strptime(element ->> '$.dt_txt', '%Y-%m-%d %H:%M:%S') AS forecast_time,
       element ->> '$.weather[0].description' AS outlook,
       try_cast(element ->> '$.main.temp' AS DOUBLE) AS temperature,
       try_cast(element ->> '$.main.feels_like' AS DOUBLE) AS feels_like,
       try_cast(element ->> '$.wind.speed' AS DOUBLE) AS wind_speed,
       try_cast(element ->> '$.pop' AS DOUBLE) AS rain_prob
FROM feed_elements
WHERE feed = 'forecast'
  AND strftime(forecast_time, '%Y-%m-%d %H:%M:%S') = (element ->> '$.dt_txt')
  AND json_type(element, '$.weather[0].description') IN ('VARCHAR', 'NULL')
  AND json_type(element, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
  AND json_type(element, '$.main.feels_like') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
  AND json_type(element, '$.wind.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
  AND json_type(element, '$.pop') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
