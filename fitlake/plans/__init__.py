"""Batch jobs over a lake folder. Each job takes (spark, lake_dir) and returns its result."""
