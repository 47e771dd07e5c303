"""Jobs that load and maintain the stored tables."""
