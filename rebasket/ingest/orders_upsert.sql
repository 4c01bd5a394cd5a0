WITH winners AS (
    SELECT order_id, user_id, ['prior', 'train', 'test'][eval_set + 1] AS eval_set,
           order_number, order_dow, order_hour_of_day, days_since_prior_order
    FROM $ingest_orders_csv
    JOIN orders_csv USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT *,
       CASE WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'inserted'
            WHEN order_id IN (SELECT order_id FROM (FROM winners EXCEPT FROM shop_orders)) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (FROM winners UNION ALL FROM shop_orders ANTI JOIN winners USING (order_id))
