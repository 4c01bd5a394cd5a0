WITH totals AS (
    SELECT product_id, count(*) AS p_total_orders, count(*) FILTER (reordered = 1) AS p_reorders
    FROM prior_lines
    GROUP BY product_id
)
SELECT product_id, p_total_orders, p_reorders, p_reorders / p_total_orders AS p_reorder_rate,
       p_vegan, p_organic, p_gluten_free, p_vegetarian, p_lowfat, p_lite,
       department_id AS p_department_id, aisle_id AS p_aisle_id
FROM totals
LEFT JOIN $product_catalog USING (product_id)
