"""Spark pipelines for flood events, weather features, imagery counts and land use."""
