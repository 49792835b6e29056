"""The warehouse: partitioned Parquet tables and views in Spark's catalog."""
