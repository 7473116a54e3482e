SELECT * FROM city ORDER BY city_id LIMIT 5
