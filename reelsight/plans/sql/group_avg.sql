SELECT rating, AVG(length) AS avg_length FROM film GROUP BY rating
UNION ALL
SELECT 'all' AS rating, AVG(length) AS avg_length FROM film
