-- uses: city_flights
SELECT city_id, (row_number() OVER (PARTITION BY city_id
    ORDER BY count(*) DESC, departure_icao))::INTEGER AS origin_rank,
       departure_icao, count(*) AS arrivals, count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share
FROM city_flights WHERE departure_icao NOT IN ('', 'N/D')
GROUP BY city_id, departure_icao
QUALIFY origin_rank <= 5
