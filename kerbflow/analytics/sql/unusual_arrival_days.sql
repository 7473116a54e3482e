-- uses: city_flights
WITH days AS (
    SELECT city_id, arrival_date AS day, count(*) AS n FROM city_flights WHERE arrival_time IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT city_id, unnest(generate_series(min(day) + 28, max(day), INTERVAL 1 DAY))::DATE
        AS arrival_date FROM days GROUP BY city_id
)
SELECT city_id, arrival_date, coalesce(sum(n) FILTER (day = arrival_date), 0)::BIGINT AS arrivals,
       coalesce(sum(n) FILTER (arrival_date - day IN (7, 14, 21, 28)), 0) / 4 AS baseline,
       CASE WHEN baseline < 5 THEN 'thin' WHEN arrivals >= 1.5 * baseline THEN 'surge'
            WHEN arrivals <= 0.5 * baseline THEN 'slump' ELSE 'usual' END AS verdict
FROM judged JOIN days USING (city_id)
GROUP BY city_id, arrival_date
