-- The prior lines of known orders, with their orders' columns.
SELECT * FROM prior_lines JOIN shop_orders USING (order_id)
