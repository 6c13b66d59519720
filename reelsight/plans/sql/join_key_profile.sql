SELECT 'rental.inventory_id -> inventory.inventory_id' AS path,
       (SELECT COUNT(*) FROM rental) AS child_rows,
       (SELECT COUNT(*) FROM rental WHERE inventory_id IS NULL) AS child_null_keys,
       (SELECT COUNT(DISTINCT inventory_id) FROM rental) AS child_keys,
       (SELECT COUNT(DISTINCT inventory_id) FROM inventory) AS parent_keys,
       (SELECT COUNT(DISTINCT inventory_id) FROM rental AS x WHERE NOT EXISTS (SELECT 1 FROM inventory AS y WHERE y.inventory_id = x.inventory_id)) AS orphan_keys,
       (SELECT COUNT(DISTINCT inventory_id) FROM inventory AS y WHERE NOT EXISTS (SELECT 1 FROM rental AS x WHERE x.inventory_id = y.inventory_id)) AS unused_parent_keys,
       (SELECT COUNT(DISTINCT inventory_id) FROM rental AS x WHERE EXISTS (SELECT 1 FROM inventory AS y WHERE y.inventory_id = x.inventory_id)) AS shared_keys,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM rental WHERE inventory_id IS NOT NULL GROUP BY inventory_id)) AS max_child_rows,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM inventory WHERE inventory_id IS NOT NULL GROUP BY inventory_id)) AS max_parent_rows
UNION ALL
SELECT 'inventory.film_id -> film.film_id' AS path,
       (SELECT COUNT(*) FROM inventory) AS child_rows,
       (SELECT COUNT(*) FROM inventory WHERE film_id IS NULL) AS child_null_keys,
       (SELECT COUNT(DISTINCT film_id) FROM inventory) AS child_keys,
       (SELECT COUNT(DISTINCT film_id) FROM film) AS parent_keys,
       (SELECT COUNT(DISTINCT film_id) FROM inventory AS x WHERE NOT EXISTS (SELECT 1 FROM film AS y WHERE y.film_id = x.film_id)) AS orphan_keys,
       (SELECT COUNT(DISTINCT film_id) FROM film AS y WHERE NOT EXISTS (SELECT 1 FROM inventory AS x WHERE x.film_id = y.film_id)) AS unused_parent_keys,
       (SELECT COUNT(DISTINCT film_id) FROM inventory AS x WHERE EXISTS (SELECT 1 FROM film AS y WHERE y.film_id = x.film_id)) AS shared_keys,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM inventory WHERE film_id IS NOT NULL GROUP BY film_id)) AS max_child_rows,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM film WHERE film_id IS NOT NULL GROUP BY film_id)) AS max_parent_rows
UNION ALL
SELECT 'film_category.film_id -> film.film_id' AS path,
       (SELECT COUNT(*) FROM film_category) AS child_rows,
       (SELECT COUNT(*) FROM film_category WHERE film_id IS NULL) AS child_null_keys,
       (SELECT COUNT(DISTINCT film_id) FROM film_category) AS child_keys,
       (SELECT COUNT(DISTINCT film_id) FROM film) AS parent_keys,
       (SELECT COUNT(DISTINCT film_id) FROM film_category AS x WHERE NOT EXISTS (SELECT 1 FROM film AS y WHERE y.film_id = x.film_id)) AS orphan_keys,
       (SELECT COUNT(DISTINCT film_id) FROM film AS y WHERE NOT EXISTS (SELECT 1 FROM film_category AS x WHERE x.film_id = y.film_id)) AS unused_parent_keys,
       (SELECT COUNT(DISTINCT film_id) FROM film_category AS x WHERE EXISTS (SELECT 1 FROM film AS y WHERE y.film_id = x.film_id)) AS shared_keys,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM film_category WHERE film_id IS NOT NULL GROUP BY film_id)) AS max_child_rows,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM film WHERE film_id IS NOT NULL GROUP BY film_id)) AS max_parent_rows
UNION ALL
SELECT 'film_category.category_id -> category.category_id' AS path,
       (SELECT COUNT(*) FROM film_category) AS child_rows,
       (SELECT COUNT(*) FROM film_category WHERE category_id IS NULL) AS child_null_keys,
       (SELECT COUNT(DISTINCT category_id) FROM film_category) AS child_keys,
       (SELECT COUNT(DISTINCT category_id) FROM category) AS parent_keys,
       (SELECT COUNT(DISTINCT category_id) FROM film_category AS x WHERE NOT EXISTS (SELECT 1 FROM category AS y WHERE y.category_id = x.category_id)) AS orphan_keys,
       (SELECT COUNT(DISTINCT category_id) FROM category AS y WHERE NOT EXISTS (SELECT 1 FROM film_category AS x WHERE x.category_id = y.category_id)) AS unused_parent_keys,
       (SELECT COUNT(DISTINCT category_id) FROM film_category AS x WHERE EXISTS (SELECT 1 FROM category AS y WHERE y.category_id = x.category_id)) AS shared_keys,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM film_category WHERE category_id IS NOT NULL GROUP BY category_id)) AS max_child_rows,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM category WHERE category_id IS NOT NULL GROUP BY category_id)) AS max_parent_rows
UNION ALL
SELECT 'film_actor.film_id -> film.film_id' AS path,
       (SELECT COUNT(*) FROM film_actor) AS child_rows,
       (SELECT COUNT(*) FROM film_actor WHERE film_id IS NULL) AS child_null_keys,
       (SELECT COUNT(DISTINCT film_id) FROM film_actor) AS child_keys,
       (SELECT COUNT(DISTINCT film_id) FROM film) AS parent_keys,
       (SELECT COUNT(DISTINCT film_id) FROM film_actor AS x WHERE NOT EXISTS (SELECT 1 FROM film AS y WHERE y.film_id = x.film_id)) AS orphan_keys,
       (SELECT COUNT(DISTINCT film_id) FROM film AS y WHERE NOT EXISTS (SELECT 1 FROM film_actor AS x WHERE x.film_id = y.film_id)) AS unused_parent_keys,
       (SELECT COUNT(DISTINCT film_id) FROM film_actor AS x WHERE EXISTS (SELECT 1 FROM film AS y WHERE y.film_id = x.film_id)) AS shared_keys,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM film_actor WHERE film_id IS NOT NULL GROUP BY film_id)) AS max_child_rows,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM film WHERE film_id IS NOT NULL GROUP BY film_id)) AS max_parent_rows
UNION ALL
SELECT 'film_actor.actor_id -> actor.actor_id' AS path,
       (SELECT COUNT(*) FROM film_actor) AS child_rows,
       (SELECT COUNT(*) FROM film_actor WHERE actor_id IS NULL) AS child_null_keys,
       (SELECT COUNT(DISTINCT actor_id) FROM film_actor) AS child_keys,
       (SELECT COUNT(DISTINCT actor_id) FROM actor) AS parent_keys,
       (SELECT COUNT(DISTINCT actor_id) FROM film_actor AS x WHERE NOT EXISTS (SELECT 1 FROM actor AS y WHERE y.actor_id = x.actor_id)) AS orphan_keys,
       (SELECT COUNT(DISTINCT actor_id) FROM actor AS y WHERE NOT EXISTS (SELECT 1 FROM film_actor AS x WHERE x.actor_id = y.actor_id)) AS unused_parent_keys,
       (SELECT COUNT(DISTINCT actor_id) FROM film_actor AS x WHERE EXISTS (SELECT 1 FROM actor AS y WHERE y.actor_id = x.actor_id)) AS shared_keys,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM film_actor WHERE actor_id IS NOT NULL GROUP BY actor_id)) AS max_child_rows,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM actor WHERE actor_id IS NOT NULL GROUP BY actor_id)) AS max_parent_rows
UNION ALL
SELECT 'payment.rental_id -> rental.rental_id' AS path,
       (SELECT COUNT(*) FROM payment) AS child_rows,
       (SELECT COUNT(*) FROM payment WHERE rental_id IS NULL) AS child_null_keys,
       (SELECT COUNT(DISTINCT rental_id) FROM payment) AS child_keys,
       (SELECT COUNT(DISTINCT rental_id) FROM rental) AS parent_keys,
       (SELECT COUNT(DISTINCT rental_id) FROM payment AS x WHERE NOT EXISTS (SELECT 1 FROM rental AS y WHERE y.rental_id = x.rental_id)) AS orphan_keys,
       (SELECT COUNT(DISTINCT rental_id) FROM rental AS y WHERE NOT EXISTS (SELECT 1 FROM payment AS x WHERE x.rental_id = y.rental_id)) AS unused_parent_keys,
       (SELECT COUNT(DISTINCT rental_id) FROM payment AS x WHERE EXISTS (SELECT 1 FROM rental AS y WHERE y.rental_id = x.rental_id)) AS shared_keys,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM payment WHERE rental_id IS NOT NULL GROUP BY rental_id)) AS max_child_rows,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM rental WHERE rental_id IS NOT NULL GROUP BY rental_id)) AS max_parent_rows
