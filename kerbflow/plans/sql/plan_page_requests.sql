SELECT city_name, 'https://pages.example.org/wiki/' || url_encode(city_name) AS url, count(*) AS times_listed,
       city_name IN (SELECT city_name FROM city) AS is_stored,
       city_name IN (SELECT city_name FROM city_pages WHERE html IS NOT NULL) AS has_page
FROM city_list WHERE city_name <> '' GROUP BY city_name
