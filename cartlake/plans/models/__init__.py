"""Predictive models on cart history, trained on data before a cutoff and applied to later data."""
