"""Column expressions: number parsing and printing, distances, vector text."""
