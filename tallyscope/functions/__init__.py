"""Column expressions: measure parsing, exact rounding arithmetic, text clean-up, SQL text."""
