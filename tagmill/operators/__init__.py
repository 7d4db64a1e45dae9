"""DataFrame transformations: the ingestion pipeline and skew-tolerant building blocks."""
