WITH film_keys AS (
  SELECT film_id AS k, COUNT(*) AS record_count FROM film GROUP BY film_id
), category_keys AS (
  SELECT category_id AS k, COUNT(*) AS record_count FROM category GROUP BY category_id
)
SELECT 'film' AS table_name, record_count, COUNT(k) AS key_count FROM film_keys GROUP BY record_count
UNION ALL
SELECT 'category' AS table_name, record_count, COUNT(k) AS key_count FROM category_keys GROUP BY record_count
