SELECT customer_id, SUM(amount) AS total_paid FROM payment GROUP BY customer_id
