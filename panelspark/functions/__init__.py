"""Column expressions for cells, headings, report periods and peer ranks."""
