SELECT actor_id, left(first_name, 1) AS initial, right(last_name, 3) AS last_three,
       length(rtrim(first_name)) AS first_name_len
FROM actor
