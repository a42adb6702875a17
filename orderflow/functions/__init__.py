"""Column expressions: dates and weekdays in local time, districts, exact
amounts, document and wire formats, and lenient JSON field parsing."""
