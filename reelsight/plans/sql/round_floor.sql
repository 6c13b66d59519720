SELECT film_id, ROUND(rental_rate) AS rate_rounded,
       ROUND(replacement_cost * 1.5, 1) AS cost_with_margin,
       FLOOR(replacement_cost) AS cost_floor
FROM film
