SELECT film_id, rental_rate * rental_duration AS rate_total,
       replacement_cost - rental_rate AS cost_gap,
       CAST(length AS DOUBLE) / 60 AS hours,
       CAST(trunc(length / 60.0) AS INTEGER) AS whole_hours
FROM film
