"""Column expressions: tokenising, parsing, casing and time arithmetic."""
