"""Incremental table updates from the cart and client change data capture (CDC) feeds."""
