WITH paid_once AS (
  SELECT payment_id, any_value(customer_id) AS customer_id, any_value(rental_id) AS rental_id, any_value(amount) AS amount
  FROM payment GROUP BY payment_id
), rented AS (
  SELECT r.customer_id, count(*) AS rentals, sum(coalesce(f.rental_rate, 0)) AS charged,
         count(*) FILTER (r.rental_id NOT IN (SELECT rental_id FROM paid_once WHERE amount > 0 AND rental_id IS NOT NULL)) AS unpaid
  FROM rental_current_state_merge r LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f USING (film_id)
  GROUP BY r.customer_id
), paying AS (
  SELECT customer_id, sum(amount) AS paid, count(*) FILTER (amount < 0) AS refunds FROM paid_once GROUP BY customer_id
)
SELECT customer_id, coalesce(rentals, 0) AS rentals, CAST(coalesce(charged, 0) AS DECIMAL(15,2)) AS charged,
       CAST(coalesce(paid, 0) AS DECIMAL(15,2)) AS paid, CAST(coalesce(paid, 0) - coalesce(charged, 0) AS DECIMAL(15,2)) AS balance,
       coalesce(unpaid, 0) AS unpaid_rentals, coalesce(refunds, 0) AS refunds
FROM rented FULL JOIN paying USING (customer_id) WHERE customer_id IS NOT NULL
