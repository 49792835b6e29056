"""Football data on Spark: feed ingestion, league marts, data quality checks, ratings and forecasts."""
