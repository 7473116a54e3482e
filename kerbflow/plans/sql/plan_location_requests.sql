WITH located AS (
    SELECT city_id, 'lat=' || latitude || '&lon=' || longitude AS place FROM city WHERE place IS NOT NULL
)
SELECT city_id, 'forecast' AS feed, 'https://forecast.example.org/forecast?' || place || '&units=metric' AS url
FROM located
UNION ALL
SELECT city_id, 'airport',
       'https://air.example.org/airports/search/location?' || place || '&radiusKm=50&limit=10&withFlightInfoOnly=false'
FROM located
