"""Column expressions: vectors, capture lines and run reports."""
