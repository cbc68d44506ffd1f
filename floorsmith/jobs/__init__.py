"""Batch job entry points that read inputs, process them and write the results."""
