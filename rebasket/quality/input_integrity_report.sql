WITH lines AS (
    SELECT 'prior' AS split, * FROM prior_lines UNION ALL SELECT 'train', * FROM train_lines
), counted AS (
    SELECT split || '_lines' AS table_name,
           count(l.order_id) AS n_rows,
           n_rows - count(o.order_id) AS unknown_order,
           count(*) FILTER (o.eval_set <> split) AS wrong_split,
           n_rows - count(p.product_id) AS unknown_product,
           count(p.product_id) - count(a.aisle_id) AS unknown_aisle,
           count(p.product_id) - count(d.department_id) AS unknown_department,
           count(l.order_id) FILTER (add_to_cart_order IS NULL OR reordered IS NULL) AS null_field,
           n_rows - count(DISTINCT (l.order_id, l.product_id)) FILTER (l.order_id IS NOT NULL) AS repeated_key,
           count(*) FILTER (l.product_id >= 100000) AS wide_product_id
    FROM (VALUES ('prior'), ('train')) splits(split)
    LEFT JOIN lines l USING (split)
    LEFT JOIN shop_orders o ON o.order_id = l.order_id
    LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
    LEFT JOIN departments d ON d.department_id = p.department_id
    GROUP BY split
)
SELECT table_name, check_name, n_rows, n_bad
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME check_name VALUE n_bad)
