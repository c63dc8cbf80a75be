"""Load, validate, model and monitor a film catalogue with Spark."""

__version__ = "0.1.0"
