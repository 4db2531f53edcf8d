"""Column functions: text, numbers, dates, match outcomes and name similarity."""
