"""Column expressions: field paths, JSON values, file names, dates and text."""
