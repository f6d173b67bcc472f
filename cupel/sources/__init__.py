"""Readers and writers: CSV, manifests, source tables and Parquet snapshots."""
