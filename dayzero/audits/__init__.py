"""Data quality checks for the source table joins that all other metrics depend on."""
