"""Writers for CSV, JSON Lines and Parquet tables."""
