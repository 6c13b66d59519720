SELECT * FROM rental_current_state_merge
