WITH totals AS (
    SELECT CASE grouping(department_id, aisle_id)
               WHEN 0 THEN 'aisle' WHEN 1 THEN 'department' ELSE 'total' END AS grain,
           department_id, aisle_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
           count(DISTINCT product_id) AS n_products, count(DISTINCT user_id) AS n_users,
           count(*) FILTER (reordered = 1) / nullif(count(*), 0) AS reorder_rate
    FROM prior_lines
    LEFT JOIN shop_orders USING (order_id)
    LEFT JOIN products USING (product_id)
    GROUP BY ROLLUP (department_id, aisle_id)
)
SELECT grain, department_id, aisle_id, department, aisle, n_lines, n_orders, n_products, n_users, reorder_rate
FROM totals
LEFT JOIN departments USING (department_id)
LEFT JOIN aisles USING (aisle_id)
