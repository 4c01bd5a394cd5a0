"""Market basket analysis, customer segmentation and product recommendations."""
