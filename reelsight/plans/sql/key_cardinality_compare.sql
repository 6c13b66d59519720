SELECT 'rental' AS table_name, COUNT(DISTINCT inventory_id) AS distinct_keys FROM rental
UNION ALL
SELECT 'inventory' AS table_name, COUNT(DISTINCT inventory_id) AS distinct_keys FROM inventory
