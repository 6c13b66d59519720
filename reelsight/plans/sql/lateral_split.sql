SELECT film_id, CAST(generate_subscripts(string_split(title, ' '), 1) - 1 AS INTEGER) AS pos,
       unnest(string_split(title, ' ')) AS word
FROM film
