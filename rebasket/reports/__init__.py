"""Reports on sales, buyers, demand over time and reorder rates."""
