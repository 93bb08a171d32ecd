"""Market basket analysis of orders that contain a promoted product."""
