-- uses: listed_city_flights
SELECT city_id, window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS arrivals
FROM (SELECT city_id, date_trunc('hour', arrival_time) - to_hours(unnest([0, 1, 2])) AS window_start
FROM listed_city_flights)
GROUP BY ALL
