SELECT customer_id FROM rental
UNION ALL
SELECT customer_id FROM payment
