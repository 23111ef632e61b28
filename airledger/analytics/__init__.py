"""Reports on air quality, alerting and ingestion health."""
