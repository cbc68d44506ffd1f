"""Reports on data quality, earnings, recommendations and published schedules."""
