"""PySpark ingestion, storage, serving and analytics for a fleet of air-quality sensors."""

__version__ = "0.1.0"
