WITH seen AS (
    SELECT t.order_id, t.user_id, l.product_id, t.order_number AS target,
           coalesce(t.days_since_prior_order, 0) AS own_gap,
           count(DISTINCT l.order_id) AS n_orders, min(l.order_number) AS earliest, max(l.order_number) AS latest
    FROM shop_orders t
    JOIN $user_lines l ON l.user_id = t.user_id AND l.order_number < t.order_number
    WHERE t.eval_set <> 'prior'
    GROUP BY ALL
)
SELECT s.order_id, product_id, n_orders,
       target - latest AS orders_since_last,
       n_orders / (target - earliest) AS rate_since_first,
       any_value(own_gap) + coalesce(sum(o.days_since_prior_order), 0) AS days_since_last
FROM seen s
LEFT JOIN shop_orders o ON o.user_id = s.user_id AND o.order_number > latest AND o.order_number < target
GROUP BY ALL
