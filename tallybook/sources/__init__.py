"""Readers and writers: manifests, landing areas, documents, CSV files and stored tables."""
