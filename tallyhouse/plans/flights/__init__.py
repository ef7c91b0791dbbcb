"""Flight feed ingestion, enrichment and reporting."""
