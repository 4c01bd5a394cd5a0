SELECT order_id, product_id, add_to_cart_order, reordered, user_id,
       CASE eval_set WHEN 'prior' THEN 0 WHEN 'train' THEN 1 WHEN 'test' THEN 2 END AS eval_set,
       order_number, order_dow, order_hour_of_day, days_since_prior_order,
       product_name, aisle_id, department_id, aisle, department
FROM prior_lines
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN aisles USING (aisle_id)
LEFT JOIN departments USING (department_id)
