"""Data quality checks for source files, raw records, stored flights and key constraints."""
