"""Warehouse load jobs: staging, ingestion, the model layer and the mart layer."""
