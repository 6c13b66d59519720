SELECT * FROM rental AS r
WHERE NOT EXISTS (SELECT 1 FROM inventory AS i WHERE i.inventory_id = r.inventory_id)
