"""Column expressions for text, CSV lines and typed values."""
