"""DataFrame operators: deduplication, merges, data-quality checks and reshaping."""
