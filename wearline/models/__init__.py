"""Scalers and models: training on Spark, inference and persistence."""
