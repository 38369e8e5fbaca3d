"""Data quality audits of the source tables, and fixes for issues that would distort reports."""
