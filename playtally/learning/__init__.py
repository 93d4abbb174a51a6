"""Player behaviour models, fitted with Spark MLlib or directly with DataFrame operations."""
