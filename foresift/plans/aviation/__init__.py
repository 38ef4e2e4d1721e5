"""Flight delay analysis and prediction jobs."""
