"""Sketch-based approximations of metrics that are too expensive to compute exactly."""
