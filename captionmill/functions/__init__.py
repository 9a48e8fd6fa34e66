"""Column expressions. Each takes and returns a Column and works in both batch and streaming queries."""
