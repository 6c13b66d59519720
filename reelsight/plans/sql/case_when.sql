SELECT film_id,
       CASE WHEN length < 60 THEN 'short'
            WHEN length <= 120 THEN 'feature'
            WHEN length <= 180 THEN 'long' END AS length_class
FROM film
