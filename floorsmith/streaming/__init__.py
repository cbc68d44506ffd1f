"""Structured Streaming jobs that keep tables and policies up to date as data arrives."""
