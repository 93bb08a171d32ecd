"""Reusable DataFrame operators that keep the analyses efficient and robust to data skew."""
