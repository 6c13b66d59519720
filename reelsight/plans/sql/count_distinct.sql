SELECT customer_id, COUNT(DISTINCT inventory_id) AS copies FROM rental GROUP BY customer_id
