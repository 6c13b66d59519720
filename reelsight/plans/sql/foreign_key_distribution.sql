WITH links AS (
  SELECT film_id AS k, COUNT(category_id) AS record_count FROM film_category GROUP BY film_id
)
SELECT record_count, COUNT(k) AS key_count FROM links GROUP BY record_count
