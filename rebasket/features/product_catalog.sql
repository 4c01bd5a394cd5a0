SELECT product_id, product_name, aisle_id, department_id, aisle, department,
       list_contains(tokens, 'Vegan')::INT AS p_vegan,
       list_contains(tokens, 'Organic')::INT AS p_organic,
       list_contains(tokens, 'Gluten')::INT AS p_gluten_free,
       list_contains(tokens, 'Vegetarian')::INT AS p_vegetarian,
       list_contains(tokens, 'Lowfat')::INT AS p_lowfat,
       list_contains(tokens, 'Lite')::INT AS p_lite
FROM $product_tokens
LEFT JOIN aisles USING (aisle_id)
LEFT JOIN departments USING (department_id)
