"""Load, clean and analyze a shop's purchase requests (carts) with Spark."""

__version__ = "0.1.0"
