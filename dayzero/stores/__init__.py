"""Precomputed, persisted tables that let analyses avoid scanning the fact tables."""
