"""Data sources: feed documents, landed files, Parquet datasets and JDBC databases."""
