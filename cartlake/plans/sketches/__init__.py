"""Approximate aggregations that use bounded-size sketches to avoid large shuffles."""
