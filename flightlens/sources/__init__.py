"""Readers for stored tables, folders, CSV files and ZIP archives."""
