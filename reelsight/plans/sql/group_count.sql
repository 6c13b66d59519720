SELECT customer_id, COUNT(*) AS rentals, COUNT(return_date) AS returned
FROM rental GROUP BY customer_id
