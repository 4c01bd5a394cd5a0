"""Product, user and user-product features, and the feature matrix built from them."""
