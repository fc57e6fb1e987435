"""Column expressions: text and number parsing, dates, formats and order helpers."""
