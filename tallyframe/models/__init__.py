"""Models trained on counts. Records are aggregated once, and training uses only the weighted groups."""
