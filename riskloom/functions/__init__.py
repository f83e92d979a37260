"""Column expressions and shared DataFrame techniques."""
