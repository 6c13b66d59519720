SELECT 'rental' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE NOT (rental_id IS NULL)) AS rows_loaded,
       COUNT(*) FILTER (WHERE rental_id IS NULL) AS rows_rejected
FROM rental
UNION ALL
SELECT 'payment' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE NOT (payment_id IS NULL)) AS rows_loaded,
       COUNT(*) FILTER (WHERE payment_id IS NULL) AS rows_rejected
FROM payment
UNION ALL
SELECT 'inventory' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE NOT (inventory_id IS NULL)) AS rows_loaded,
       COUNT(*) FILTER (WHERE inventory_id IS NULL) AS rows_rejected
FROM inventory
UNION ALL
SELECT 'film' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE NOT (film_id IS NULL OR title IS NULL OR language_id IS NULL OR rental_duration IS NULL OR rental_rate IS NULL OR last_update IS NULL OR fulltext IS NULL OR COALESCE(length(title) > 255, FALSE) OR COALESCE(length(rating) > 5, FALSE))) AS rows_loaded,
       COUNT(*) FILTER (WHERE film_id IS NULL OR title IS NULL OR language_id IS NULL OR rental_duration IS NULL OR rental_rate IS NULL OR last_update IS NULL OR fulltext IS NULL OR COALESCE(length(title) > 255, FALSE) OR COALESCE(length(rating) > 5, FALSE)) AS rows_rejected
FROM film
UNION ALL
SELECT 'film_category' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE NOT (film_id IS NULL OR category_id IS NULL OR last_update IS NULL)) AS rows_loaded,
       COUNT(*) FILTER (WHERE film_id IS NULL OR category_id IS NULL OR last_update IS NULL) AS rows_rejected
FROM film_category
UNION ALL
SELECT 'category' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE NOT (category_id IS NULL OR name IS NULL OR last_update IS NULL OR COALESCE(length(name) > 25, FALSE))) AS rows_loaded,
       COUNT(*) FILTER (WHERE category_id IS NULL OR name IS NULL OR last_update IS NULL OR COALESCE(length(name) > 25, FALSE)) AS rows_rejected
FROM category
UNION ALL
SELECT 'film_actor' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE NOT (actor_id IS NULL OR film_id IS NULL OR last_update IS NULL)) AS rows_loaded,
       COUNT(*) FILTER (WHERE actor_id IS NULL OR film_id IS NULL OR last_update IS NULL) AS rows_rejected
FROM film_actor
UNION ALL
SELECT 'actor' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE NOT (actor_id IS NULL OR first_name IS NULL OR last_name IS NULL OR last_update IS NULL OR COALESCE(length(first_name) > 45, FALSE) OR COALESCE(length(last_name) > 45, FALSE))) AS rows_loaded,
       COUNT(*) FILTER (WHERE actor_id IS NULL OR first_name IS NULL OR last_name IS NULL OR last_update IS NULL OR COALESCE(length(first_name) > 45, FALSE) OR COALESCE(length(last_name) > 45, FALSE)) AS rows_rejected
FROM actor
UNION ALL
SELECT 'language' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE NOT (language_id IS NULL)) AS rows_loaded,
       COUNT(*) FILTER (WHERE language_id IS NULL) AS rows_rejected
FROM language
UNION ALL
SELECT 'store' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE NOT (store_id IS NULL)) AS rows_loaded,
       COUNT(*) FILTER (WHERE store_id IS NULL) AS rows_rejected
FROM store
UNION ALL
SELECT 'staff' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE NOT (staff_id IS NULL)) AS rows_loaded,
       COUNT(*) FILTER (WHERE staff_id IS NULL) AS rows_rejected
FROM staff
