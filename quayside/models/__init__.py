"""Models trained with Spark ML. Each model is saved, and scoring always uses the reloaded copy."""
