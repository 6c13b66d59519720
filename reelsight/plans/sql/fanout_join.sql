SELECT fa.actor_id, fa.film_id, fc.category_id
FROM film_actor AS fa JOIN film_category AS fc ON fa.film_id = fc.film_id
