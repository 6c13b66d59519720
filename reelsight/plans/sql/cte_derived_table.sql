WITH per_film AS (
  SELECT i.film_id, COUNT(DISTINCT r.inventory_id) AS copies_rented
  FROM rental AS r
  JOIN inventory AS i ON r.inventory_id = i.inventory_id
  GROUP BY i.film_id
)
SELECT copies_rented, COUNT(*) AS films FROM per_film GROUP BY copies_rented
