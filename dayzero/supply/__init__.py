"""Analyses of whether warehouses had enough stock for each campaign."""
