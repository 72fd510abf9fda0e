"""Machine learning models and resampling estimates. Features come from Spark aggregations; scoring models use MLlib."""
