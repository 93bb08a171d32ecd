"""Analyses of campaign buyers and their pre- and post-campaign behaviour."""
