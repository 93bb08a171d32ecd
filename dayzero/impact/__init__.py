"""Promo-day impact analyses: sales, discounts, funding and hourly breakdowns."""
