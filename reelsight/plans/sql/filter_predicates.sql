SELECT * FROM rental
WHERE year(rental_date) = year(return_date) AND rental_date <= return_date
