SELECT 'rental.inventory_id' AS relation, COUNT(DISTINCT r.inventory_id) AS unique_keys
FROM rental AS r
WHERE NOT EXISTS (SELECT 1 FROM inventory AS i WHERE i.inventory_id = r.inventory_id)
UNION ALL
SELECT 'inventory.film_id' AS relation, COUNT(DISTINCT i.film_id) AS unique_keys
FROM inventory AS i
WHERE NOT EXISTS (SELECT 1 FROM film AS f WHERE f.film_id = i.film_id)
UNION ALL
SELECT 'film_category.category_id' AS relation, COUNT(DISTINCT fc.category_id) AS unique_keys
FROM film_category AS fc
WHERE NOT EXISTS (SELECT 1 FROM category AS c WHERE c.category_id = fc.category_id)
