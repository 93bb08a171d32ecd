"""Analyses of incremental campaign demand versus demand shifted between days and products."""
