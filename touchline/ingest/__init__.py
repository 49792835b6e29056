"""Ingestion layer: flatten, validate and merge documents, and monitor the upstream source."""
