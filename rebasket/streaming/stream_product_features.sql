SELECT * FROM $product_features
