"""Column expressions for string values, times of day, delays, CSV lines and file paths."""
