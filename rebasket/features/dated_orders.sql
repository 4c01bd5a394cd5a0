-- Each order with its day: the running sum of its user's gaps.
SELECT *, sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS day
FROM shop_orders
