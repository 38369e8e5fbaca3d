"""Ingest source exports into the raw zone (standardized CSV files) and then the trusted zone."""
