SELECT f.film_id, f.title FROM film AS f
WHERE EXISTS (SELECT 1 FROM inventory AS i WHERE i.film_id = f.film_id)
