"""Client profile and retention analytics."""
