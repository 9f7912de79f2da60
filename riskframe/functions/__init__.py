"""Expression builders and column helpers. Nothing here triggers a Spark job."""
