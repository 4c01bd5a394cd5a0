WITH users AS (
    SELECT user_id, count(*) AS u_total_orders FROM shop_orders GROUP BY user_id
)
SELECT user_id, u_total_orders,
       count(product_id) AS u_total_products,
       list_sort(list_distinct(list(product_id))) AS u_all_products,
       count(DISTINCT product_id) AS u_total_distinct_products,
       count(product_id) / u_total_orders AS u_avg_basket_size,
       avg(days_since_prior_order) AS u_avg_days_bn_orders,
       count(*) FILTER (department_id = 8) > 0 AS u_has_a_pet,
       count(*) FILTER (department_id = 18) > 0 AS u_has_a_baby
FROM users
LEFT JOIN $user_lines USING (user_id)
LEFT JOIN products USING (product_id)
GROUP BY user_id, u_total_orders
