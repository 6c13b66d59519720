SELECT actor_id,
       array_to_string(list_transform(
         regexp_extract_all(lower(first_name), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
         lambda p: upper(left(p, 1)) || substr(p, 2)), '') AS first_name,
       array_to_string(list_transform(
         regexp_extract_all(lower(last_name), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
         lambda p: upper(left(p, 1)) || substr(p, 2)), '') AS last_name
FROM actor
