"""Models that impute missing catalogue values and recommend films, evaluated on held-out data."""
