"""DataFrame operators: decoding, counting, quality checks, enrichment and reports."""
