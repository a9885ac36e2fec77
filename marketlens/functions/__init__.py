"""Column expressions and numeric helpers used inside the operators."""
