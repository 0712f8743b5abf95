"""Output sinks: Parquet tables, databases, the catalog and CSV exports."""
