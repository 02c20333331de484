"""Readers and writers for landing CSV files, date-partitioned Parquet, the catalog and exports."""
