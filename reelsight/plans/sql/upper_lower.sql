SELECT film_id, upper(title) AS upper_title, lower(title) AS lower_title FROM film
