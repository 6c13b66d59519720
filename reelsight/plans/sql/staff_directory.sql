SELECT st.staff_id AS id, st.first_name || ' ' || st.last_name AS name,
       s.city, s.country, st.store_id AS sid
FROM staff AS st
LEFT JOIN store AS s ON st.store_id = s.store_id
