WITH carried AS (
    SELECT DISTINCT hash(r.customer_id, i.store_id, r.rental_date::DATE) AS visit, i.film_id
    FROM rental_current_state_merge r
    JOIN inventory i USING (inventory_id)
    JOIN film USING (film_id)
    WHERE r.customer_id IS NOT NULL AND i.store_id IS NOT NULL AND r.rental_date IS NOT NULL
)
SELECT a.film_id,
       row_number() OVER (PARTITION BY a.film_id ORDER BY count(*) DESC, b.film_id) AS companion_rank,
       b.film_id AS companion_film_id,
       count(*) AS visits
FROM carried a
JOIN carried b ON a.visit = b.visit AND a.film_id <> b.film_id
GROUP BY a.film_id, b.film_id
QUALIFY companion_rank <= 3
