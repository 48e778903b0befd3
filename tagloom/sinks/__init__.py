"""Output sinks: restart-safe tables, bulk files and the search index."""
