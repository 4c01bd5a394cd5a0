SELECT * EXCLUDE (user_x_product) FROM $pair_features
