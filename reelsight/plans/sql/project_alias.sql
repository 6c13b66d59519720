SELECT f.film_id AS id, f.title AS "film title", 'film' AS kind, f.rental_rate
FROM film AS f
