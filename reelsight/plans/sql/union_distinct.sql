SELECT customer_id FROM rental
UNION
SELECT customer_id FROM payment
