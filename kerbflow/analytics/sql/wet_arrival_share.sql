-- uses: nearest_weather
SELECT city_id, arrival_time::DATE AS arrival_date, count(*) AS arrivals, count(rain_prob) AS with_forecast,
       count(*) FILTER (rain_prob >= 0.5) AS wet_arrivals, wet_arrivals / nullif(with_forecast, 0) AS wet_share,
       sum(1 - rain_prob::DOUBLE) AS expected_dry
FROM nearest_weather WHERE city_id IS NOT NULL AND arrival_time IS NOT NULL GROUP BY city_id, arrival_date
