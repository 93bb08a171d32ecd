"""Models for sales baselines, discount response and buyer return propensity."""
