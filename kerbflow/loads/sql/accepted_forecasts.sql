-- uses: flatten_forecasts
-- The blocks that may enter the weather table, with their values as it stores them.
SELECT * REPLACE (
    temperature::FLOAT AS temperature, feels_like::FLOAT AS feels_like,
    wind_speed::FLOAT AS wind_speed, rain_prob::FLOAT AS rain_prob)
FROM flatten_forecasts
WHERE city_id IN (SELECT city_id FROM city) AND coalesce(length(outlook), 0) <= 255
