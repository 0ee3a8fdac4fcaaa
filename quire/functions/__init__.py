"""Column expressions and the per-document XML parse used inside the operators."""
