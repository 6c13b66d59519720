SELECT film_id, instr(title, ' ') AS space_at FROM film
