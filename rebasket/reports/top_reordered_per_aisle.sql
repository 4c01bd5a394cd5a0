SELECT aisle_id,
       row_number() OVER (PARTITION BY aisle_id ORDER BY p_reorder_rate DESC, p_total_orders DESC, product_id)::INT
           AS place,
       aisle, product_id, product_name, p_total_orders, p_reorder_rate
FROM $product_features
JOIN products USING (product_id)
LEFT JOIN aisles USING (aisle_id)
WHERE p_total_orders >= 20 AND aisle_id IS NOT NULL
QUALIFY place <= 5
