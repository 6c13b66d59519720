SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS version_rank
  FROM rental
) AS versions
WHERE version_rank = 1
