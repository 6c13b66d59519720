WITH rental_keys AS (
  SELECT inventory_id AS k, COUNT(*) AS record_count FROM rental GROUP BY inventory_id
), link_keys AS (
  SELECT film_id AS k, COUNT(*) AS record_count FROM film_category GROUP BY film_id
)
SELECT 'rental' AS table_name, record_count, COUNT(k) AS key_count FROM rental_keys GROUP BY record_count
UNION ALL
SELECT 'film_category' AS table_name, record_count, COUNT(k) AS key_count FROM link_keys GROUP BY record_count
