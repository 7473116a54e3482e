-- uses: city_flights
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY city_id) AS week_share,
       sum(arrivals) OVER (PARTITION BY city_id, day_of_week ORDER BY hour_of_day)
       / sum(arrivals) OVER (PARTITION BY city_id, day_of_week) AS day_share_so_far
FROM (
    SELECT city_id, isodow(arrival_time)::INTEGER AS day_of_week, hour(arrival_time)::INTEGER AS hour_of_day,
           count(*) AS arrivals
    FROM city_flights WHERE arrival_time IS NOT NULL GROUP BY ALL
)
