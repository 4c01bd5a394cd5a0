SELECT * FROM $user_features WHERE u_total_products > 0
