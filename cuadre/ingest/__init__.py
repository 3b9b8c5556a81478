"""Ingestion of fetched worksheet grids and JSON exports into raw tables."""
