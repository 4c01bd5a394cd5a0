SELECT submission, u_has_a_pet, u_has_a_baby, u_total_orders // 10 * 10 AS orders_from,
       count(*) AS n_orders, avg(f1) AS mean_f1, avg(n_true) AS mean_true, avg(n_pred) AS mean_pred
FROM $submission_order_f1
JOIN shop_orders USING (order_id)
JOIN $user_features USING (user_id)
GROUP BY ALL
