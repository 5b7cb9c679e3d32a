"""Column expressions: text, dates and geometry."""
