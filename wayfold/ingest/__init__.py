"""Ingestion of raw track and label files into the stored tables."""
