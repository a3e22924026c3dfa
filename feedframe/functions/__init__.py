"""Column expressions: numbers in text cells, format choice, path rules."""
