"""Models trained on event data using Spark ML or DataFrame aggregations."""
