-- The job also reports empty tables, with zeros.
WITH checked (table_name, rule) AS (
    SELECT 'city', unnest([
        ('city_id', 'missing_value', city_id IS NULL), ('city_name', 'missing_value', city_name IS NULL),
        ('city_name', 'too_long', length(city_name) > 100), ('country', 'too_long', length(country) > 100),
        ('latitude', 'out_of_range', abs(latitude) > 90), ('longitude', 'out_of_range', abs(longitude) > 180)])
    FROM city
    UNION ALL
    SELECT 'population', unnest([
        ('population_id', 'missing_value', population_id IS NULL),
        ('population_size', 'out_of_range', population_size <= 0)])
    FROM population
    UNION ALL
    SELECT 'airports', unnest([
        ('arrival_icao', 'missing_value', arrival_icao IS NULL),
        ('arrival_icao', 'too_long', length(arrival_icao) > 4)])
    FROM airports
    UNION ALL
    SELECT 'weather', unnest([
        ('weather_id', 'missing_value', weather_id IS NULL), ('outlook', 'too_long', length(outlook) > 255),
        ('forecast_time', 'off_grid', forecast_time <> time_bucket(INTERVAL 3 HOUR, forecast_time)),
        ('wind_speed', 'out_of_range', wind_speed < 0), ('rain_prob', 'out_of_range', rain_prob NOT BETWEEN 0 AND 1)])
    FROM weather
    UNION ALL
    SELECT 'flight', unnest([
        ('flight_id', 'missing_value', flight_id IS NULL), ('flight_num', 'too_long', length(flight_num) > 25),
        ('departure_icao', 'too_long', length(departure_icao) > 4),
        ('arrival_icao', 'too_long', length(arrival_icao) > 4), ('city_name', 'too_long', length(city_name) > 100)])
    FROM flight
)
SELECT table_name, rule[1] AS column_name, rule[2] AS rule,
       count(*) AS rows_checked, count(*) FILTER (checked.rule[3]) AS violations
FROM checked GROUP BY 1, 2, 3
