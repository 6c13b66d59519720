WITH dues AS (
  SELECT i.store_id, r.return_date, r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)) AS due
  FROM rental_current_state_merge r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
)
SELECT store_id, CAST(date_trunc('month', due) AS DATE) AS month,
       count(*) FILTER (return_date IS NULL) AS still_out, count(return_date) AS returned_late
FROM dues WHERE return_date > due OR (return_date IS NULL AND (SELECT max(last_update) FROM rental) > due)
GROUP BY ALL
