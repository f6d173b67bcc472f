"""Bronze layer: raw source file ingestion and validation."""
