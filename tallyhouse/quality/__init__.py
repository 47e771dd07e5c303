"""Data quality rules, table constraints and data profiling."""
