"""Sales by campaign, period, location and article."""
