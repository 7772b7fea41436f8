"""Storage layer: shared scratch space, Parquet tables with multi-table commits, and CSV exports."""
