"""Spark ML models for match outcomes and goals, season points, and playing profiles."""
