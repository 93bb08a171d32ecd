"""Read input tables and persist results to shared storage."""
