SELECT film_id,
       array_to_string(list_transform(string_split(title, ' '),
         lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS title
FROM film
