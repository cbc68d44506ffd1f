"""Readers and writers for reports, CSV exports, policy bundles, schedules and stored tables."""
