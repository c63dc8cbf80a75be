"""Reports on the catalogue, its sales and its audience."""
