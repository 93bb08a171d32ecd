"""Scorecards and rollups for the overall promotion program."""
