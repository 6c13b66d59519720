SELECT 'inventory.inventory_id' AS relation, COUNT(DISTINCT i.inventory_id) AS unique_keys
FROM inventory AS i
WHERE NOT EXISTS (SELECT 1 FROM rental AS r WHERE r.inventory_id = i.inventory_id)
UNION ALL
SELECT 'film.film_id' AS relation, COUNT(DISTINCT f.film_id) AS unique_keys
FROM film AS f
WHERE NOT EXISTS (SELECT 1 FROM inventory AS i WHERE i.film_id = f.film_id)
UNION ALL
SELECT 'category.category_id' AS relation, COUNT(DISTINCT c.category_id) AS unique_keys
FROM category AS c
WHERE NOT EXISTS (SELECT 1 FROM film_category AS fc WHERE fc.category_id = c.category_id)
