"""Transformations from the raw tables to the wide table in the trusted zone."""
