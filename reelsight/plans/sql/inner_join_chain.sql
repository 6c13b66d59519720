SELECT r.rental_id, f.title, l.name AS language, s.city
FROM rental AS r
JOIN inventory AS i ON r.inventory_id = i.inventory_id
JOIN film AS f ON i.film_id = f.film_id
JOIN language AS l ON f.language_id = l.language_id
JOIN store AS s ON i.store_id = s.store_id
