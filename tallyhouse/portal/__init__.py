"""Queries over the cleaned tables that serve the bank's read-only portal."""
