"""Models fitted to the feedback log."""
