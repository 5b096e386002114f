"""Batch jobs over the city's tables, composed from sources, operators and models."""
