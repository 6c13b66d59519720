WITH copies AS (
  SELECT film_id AS k, COUNT(DISTINCT inventory_id) AS record_count FROM inventory GROUP BY film_id
), films AS (
  SELECT category_id AS k, COUNT(DISTINCT film_id) AS record_count FROM film_category GROUP BY category_id
)
SELECT 'copies_per_film' AS relation, record_count, COUNT(k) AS key_count FROM copies GROUP BY record_count
UNION ALL
SELECT 'films_per_category' AS relation, record_count, COUNT(k) AS key_count FROM films GROUP BY record_count
