"""Data, scripts and models imported from or exported to external systems."""
