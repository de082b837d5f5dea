"""Table maintenance: constraints, deduplication, storage layouts and exports."""
