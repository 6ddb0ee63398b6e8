"""Writers: catalog tables, Parquet folders, message topics and the console."""
