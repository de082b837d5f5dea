"""Table sources and sinks: folders, raw file trees, catalogs and databases."""
