-- uses: refresh_weather
-- The ids of inserted rows are not fixed, and are null here.
SELECT * EXCLUDE (action) FROM refresh_weather
