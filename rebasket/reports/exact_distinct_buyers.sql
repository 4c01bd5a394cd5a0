-- The true numbers behind the estimates of approx_distinct_buyers.
SELECT CASE grouping(product_id, aisle_id, department_id)
           WHEN 3 THEN 'product' WHEN 5 THEN 'aisle' WHEN 6 THEN 'department' ELSE 'total' END AS grain,
       CASE grain WHEN 'total' THEN 0 ELSE coalesce(product_id, aisle_id, department_id) END AS group_id,
       count(*) AS n_lines, count(DISTINCT user_id) AS n_buyers
FROM $user_lines
LEFT JOIN products USING (product_id)
GROUP BY GROUPING SETS (product_id, aisle_id, department_id, ())
HAVING group_id IS NOT NULL
