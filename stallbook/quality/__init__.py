"""Data profiling and quality checks. These report findings without modifying the source tables."""
