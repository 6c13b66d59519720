SELECT film_id, CONCAT(title, ' (', release_year, '), ', length, ' min, rated ', rating) AS summary
FROM film
