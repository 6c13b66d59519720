WITH ranked AS (
  SELECT rental_id, inventory_id,
         ROW_NUMBER() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS version_rank
  FROM rental
), current_copy AS (
  SELECT rental_id, inventory_id FROM ranked WHERE version_rank = 1
)
SELECT c.name AS category, CAST(SUM(p.amount) AS DECIMAL(15, 2)) AS total_sales
FROM payment AS p
JOIN current_copy AS r ON p.rental_id = r.rental_id
JOIN inventory AS i ON r.inventory_id = i.inventory_id
JOIN film_category AS fc ON i.film_id = fc.film_id
JOIN category AS c ON fc.category_id = c.category_id
GROUP BY c.name
ORDER BY total_sales DESC
