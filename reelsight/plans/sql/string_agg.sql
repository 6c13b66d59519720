WITH words AS (
  SELECT film_id, generate_subscripts(string_split(title, ' '), 1) AS pos,
         unnest(string_split(title, ' ')) AS word
  FROM film
)
SELECT film_id, string_agg(upper(left(word, 1)) || lower(substr(word, 2)), ' ' ORDER BY pos) AS title
FROM words GROUP BY film_id
