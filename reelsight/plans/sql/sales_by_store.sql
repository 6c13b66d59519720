WITH ranked AS (
  SELECT rental_id, inventory_id,
         ROW_NUMBER() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS version_rank
  FROM rental
), current_copy AS (
  SELECT rental_id, inventory_id FROM ranked WHERE version_rank = 1
), per_store AS (
  SELECT i.store_id, SUM(p.amount) AS total_sales
  FROM payment AS p
  JOIN current_copy AS r ON p.rental_id = r.rental_id
  JOIN inventory AS i ON r.inventory_id = i.inventory_id
  GROUP BY i.store_id
)
SELECT s.store_id, s.city || ',' || s.country AS store,
       m.first_name || ' ' || m.last_name AS manager,
       CAST(ps.total_sales AS DECIMAL(15, 2)) AS total_sales
FROM per_store AS ps
JOIN store AS s ON ps.store_id = s.store_id
LEFT JOIN staff AS m ON s.manager_staff_id = m.staff_id
ORDER BY total_sales DESC
