"""Models that are trained on Spark, applied as column expressions, and report their own evaluation metrics."""
