"""Column expressions: time conversion, labels, rounding and formatting."""
