"""Test, profile and repair stored tables."""
