"""Utilities for building Spark plans that scale to large and skewed data."""
