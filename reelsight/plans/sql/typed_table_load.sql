SELECT * FROM film
WHERE film_id IS NOT NULL AND title IS NOT NULL AND language_id IS NOT NULL
  AND rental_duration IS NOT NULL AND rental_rate IS NOT NULL AND last_update IS NOT NULL
  AND fulltext IS NOT NULL
  AND COALESCE(length(title) <= 255, TRUE) AND COALESCE(length(rating) <= 5, TRUE)
