"""Column expressions shared by all analyses: totals, ratios, exact rounding, text and dates."""
