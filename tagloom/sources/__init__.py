"""Input table schemas and validating readers for paths and catalog tables."""
