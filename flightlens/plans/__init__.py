"""End-to-end batch jobs that load input into tables and can be restarted at any point."""
