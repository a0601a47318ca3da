"""Column expressions: text parsing, grid cells and SQL functions."""
