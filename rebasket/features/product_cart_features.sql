SELECT product_id,
       avg(add_to_cart_order) AS p_avg_position_in_basket,
       count(DISTINCT order_id) AS p_baskets,
       count(*) / p_baskets AS p_avg_count_in_basket
FROM prior_lines
GROUP BY product_id
