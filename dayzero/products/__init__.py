"""Product-level promo-day metrics."""
