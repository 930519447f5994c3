"""DataFrame -> DataFrame operators for registry, catalogue, enrichment and warehouse work."""
