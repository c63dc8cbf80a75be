"""Replicate source tables to a destination, keep them in sync and reconcile the two."""
