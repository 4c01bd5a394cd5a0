SELECT department_id, user_id, department, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders
FROM $user_lines
JOIN products USING (product_id)
LEFT JOIN departments USING (department_id)
WHERE department_id IS NOT NULL
GROUP BY ALL
